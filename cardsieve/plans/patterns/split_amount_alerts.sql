SELECT user_id, time_bucket(INTERVAL 15 MINUTE, txn_time) AS window_start, count(*) AS txn_count,
    sum(amount)::DECIMAL(20, 2) AS total_amount, max(amount) AS max_amount
FROM all_transactions
WHERE user_id IS NOT NULL AND txn_time IS NOT NULL AND amount > 0 AND amount <= 90000
GROUP BY ALL
HAVING total_amount > 90000
