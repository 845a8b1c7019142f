-- The input messages that get a live score.
SELECT msg_offset, hex(payload) AS payload
FROM ${decoded_events} JOIN transaction_events USING (msg_offset)
WHERE isfinite(amount) AND event_time IS NOT NULL
