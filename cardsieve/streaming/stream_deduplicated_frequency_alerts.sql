WITH events AS (FROM ${decoded_events} WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL)
SELECT user_id, window_end, count(DISTINCT transaction_id) AS txn_count, 'High Transaction Frequency' AS reason
FROM events
WHERE window_end <= (SELECT max(event_time) - INTERVAL 15 MINUTE FROM events)
GROUP BY user_id, window_end
HAVING txn_count > 3
