SELECT f.* REPLACE (coalesce(f.txn_time, t.txn_time) AS txn_time),
    if(f.txn_time IS NULL AND t.txn_time IS NOT NULL, 'time_filled', 'unchanged') AS repair
FROM frauds f LEFT JOIN all_transactions t USING (transaction_id)
UNION ALL
SELECT *, 'Unusual Amount Detected', 'inserted'
FROM all_transactions ANTI JOIN frauds USING (transaction_id)
WHERE amount > 90000
