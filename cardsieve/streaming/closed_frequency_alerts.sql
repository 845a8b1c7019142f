-- Live frequency alerts of one backlog: windows that end at least 15 minutes before the latest event.
WITH events AS (FROM ${decoded_events})
SELECT user_id, window_end, count(*) AS txn_count
FROM events
WHERE window_end <= (SELECT max(event_time) - INTERVAL 15 MINUTE FROM events)
GROUP BY ALL
HAVING count(*) > 3
