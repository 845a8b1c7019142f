-- The four features by which users are segmented.
SELECT user_id, ln(count(*)) AS log_count, avg(ln(amount)) AS mean_log_amount,
    avg((amount > 90000)::INT) AS large_share, avg((size > 3)::INT) AS burst_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id, time_bucket(INTERVAL 5 MINUTE, txn_time)) AS size
    FROM all_transactions WHERE user_id IS NOT NULL AND txn_time IS NOT NULL AND amount > 0
)
GROUP BY user_id
ORDER BY user_id
