-- Every transaction with the outcome of both rules; a rule does not flag where a value it needs is null.
SELECT *, txn_time::DATE AS txn_date, coalesce(amount > 90000, false) AS is_large,
    user_id IS NOT NULL AND txn_time IS NOT NULL
        AND count(*) OVER (PARTITION BY user_id, time_bucket(INTERVAL 5 MINUTE, txn_time)) > 3 AS in_burst
FROM all_transactions
