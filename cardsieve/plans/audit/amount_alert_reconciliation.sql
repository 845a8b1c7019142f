SELECT transaction_id,
    CASE
        WHEN t.transaction_id IS NULL THEN 'orphan'
        WHEN f.transaction_id IS NULL THEN CASE WHEN t.amount > 90000 THEN 'missed' END
        WHEN t.amount IS NULL OR t.amount <= 90000 THEN 'stale'
        WHEN t.amount IS DISTINCT FROM f.amount THEN 'amount_differs'
    END AS finding,
    t.amount AS txn_amount, f.amount AS alert_amount
FROM all_transactions t FULL JOIN frauds f USING (transaction_id)
WHERE finding IS NOT NULL
