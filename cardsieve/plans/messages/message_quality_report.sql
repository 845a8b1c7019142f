WITH messages AS (
    SELECT *, min(msg_offset) OVER (PARTITION BY source_table, payload) AS first_offset FROM ${message_fields}
)
SELECT source_table, arrived_at::DATE AS arrival_date, count(*) AS message_count,
    count(*) FILTER (doc IS NULL) AS unreadable,
    count(doc) FILTER (user_id IS NULL) AS no_user,
    count(doc) FILTER (event_time IS NULL) AS no_time,
    count(payload) FILTER (msg_offset > first_offset) AS redelivered,
    coalesce(max(octet_length(payload)), 0) AS max_bytes
FROM messages
GROUP BY ALL
