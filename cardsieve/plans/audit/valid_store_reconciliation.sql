SELECT transaction_id,
    CASE
        WHEN t.transaction_id IS NULL THEN 'orphan'
        WHEN t.amount > 90000 THEN 'now_large'
        WHEN t.amount IS DISTINCT FROM v.amount THEN 'amount_differs'
        WHEN t.user_id IS DISTINCT FROM v.user_id OR t.txn_time IS DISTINCT FROM v.txn_time
            OR t.location_code IS DISTINCT FROM v.location_code THEN 'details_differ'
    END AS finding,
    t.amount AS txn_amount, v.amount AS passed_amount
FROM valid_transactions v LEFT JOIN all_transactions t USING (transaction_id)
WHERE finding IS NOT NULL
