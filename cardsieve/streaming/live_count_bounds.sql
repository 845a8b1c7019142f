-- Each closed window's count without and with its late messages. A live count lies between the two.
WITH events AS (
    SELECT *, max(event_time) OVER (ORDER BY msg_offset) >= window_end + INTERVAL 15 MINUTE AS is_late
    FROM ${decoded_events}
)
SELECT user_id, window_end, count(*) FILTER (NOT is_late) AS on_time_count, count(*) AS txn_count
FROM events
WHERE window_end <= (SELECT max(event_time) - INTERVAL 15 MINUTE FROM events)
GROUP BY user_id, window_end
