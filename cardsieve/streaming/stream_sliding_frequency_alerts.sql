WITH events AS (FROM ${decoded_events}),
windowed AS (
    SELECT user_id, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM events
)
SELECT user_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS txn_count
FROM windowed
WHERE window_end <= (SELECT max(event_time) - INTERVAL 15 MINUTE FROM events)
GROUP BY ALL
HAVING count(*) > 3
