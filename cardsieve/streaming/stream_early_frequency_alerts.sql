SELECT user_id, window_end, msg_offset AS trigger_offset, transaction_id, arrived_at AS raised_at
FROM ${decoded_events}
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, window_end ORDER BY msg_offset) = 4
