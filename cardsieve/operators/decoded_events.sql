-- The input messages as the live rules see them, with the end of their 15-minute window.
SELECT msg_offset, arrived_at, transaction_id, user_id, wire_amount AS amount, timestamp_text,
    location_text AS location_code, event_time,
    time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 15 MINUTE AS window_end
FROM ${message_fields}
WHERE source_table = 'transaction_events'
