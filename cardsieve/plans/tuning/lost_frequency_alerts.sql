WITH events AS (
    SELECT *, max(event_time) OVER (ORDER BY msg_offset) AS latest
    FROM ${decoded_events} WHERE event_time IS NOT NULL
)
SELECT user_id, window_end, count(*) AS txn_count,
    count(*) FILTER (latest < window_end + INTERVAL 15 MINUTE) AS on_time_count
FROM events
GROUP BY user_id, window_end
HAVING txn_count > 3 AND on_time_count <= 3
