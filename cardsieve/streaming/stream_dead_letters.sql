SELECT msg_offset, arrived_at, transaction_id, user_id,
    amount IS NULL AS skipped_by_amount, event_time IS NULL AS skipped_by_frequency
FROM ${decoded_events}
WHERE amount IS NULL OR event_time IS NULL
