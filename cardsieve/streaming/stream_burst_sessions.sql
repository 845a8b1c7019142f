WITH events AS (FROM ${decoded_events} WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap FROM events
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 5 MINUTE) OVER (PARTITION BY user_id ORDER BY event_time) AS session
    FROM gaps
)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 5 MINUTE AS session_end,
    count(*) AS message_count, count(*) FILTER (amount > 90000) AS large_count
FROM numbered
GROUP BY user_id, session
HAVING count(*) > 3 AND session_end <= (SELECT max(event_time) - INTERVAL 15 MINUTE FROM events)
