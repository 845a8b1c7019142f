WITH events AS (SELECT *, arrived_at < TIMESTAMP '2026-03-05 12:00:00' AS in_first_run FROM ${decoded_events}),
marked AS (
    SELECT *, CASE
        WHEN window_end <= (SELECT max(event_time) - INTERVAL 15 MINUTE FROM events WHERE in_first_run) THEN 1
        WHEN window_end <= (SELECT max(event_time) - INTERVAL 15 MINUTE FROM events) THEN 2
    END AS run_number
    FROM events
)
SELECT user_id, window_end, count(*) AS txn_count, run_number,
    concat('{', '"user_id":' || user_id || ',', '"txn_count":', count(*), ',"timestamp":"',
        strftime(window_end, '%Y-%m-%d %H:%M:%S'), '","reason":"High Transaction Frequency"}') AS message
FROM marked
WHERE run_number = 2 OR (run_number = 1 AND in_first_run)
GROUP BY user_id, window_end, run_number
HAVING count(*) > 3
