SELECT * FROM all_transactions
QUALIFY amount <= 90000
    AND (txn_time IS NULL OR count(*) OVER (PARTITION BY user_id, time_bucket(INTERVAL 5 MINUTE, txn_time)) <= 3)
