-- Transactions per user and 5-minute window; null is one user.
SELECT user_id, time_bucket(INTERVAL 5 MINUTE, txn_time) AS window_start, count(*) AS txn_count, sum(amount) AS amount
FROM all_transactions
WHERE txn_time IS NOT NULL
GROUP BY ALL
