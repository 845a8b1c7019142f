WITH payments AS (
    SELECT 'all_transactions' AS store_name, transaction_id, amount, txn_time FROM all_transactions
    UNION ALL SELECT 'valid_transactions', transaction_id, amount, txn_time FROM valid_transactions
    UNION ALL SELECT 'frauds', transaction_id, amount, txn_time FROM frauds
), dated AS (
    SELECT store_name, own.amount, coalesce(known.txn_time, own.txn_time) AS row_time,
        transaction_id IN (SELECT transaction_id FROM review_labels WHERE is_fraud IS NULL) AS is_undecided
    FROM payments own LEFT JOIN all_transactions known USING (transaction_id)
    UNION ALL SELECT 'frauds_hf', NULL, alert_time, false FROM frauds_hf
), judged AS (
    SELECT *, coalesce(row_time < '2026-02-25', false) AS is_due, is_due AND NOT is_undecided AS moves FROM dated
)
SELECT store_name, row_time::DATE AS row_date, count(*) AS rows_before, count(*) FILTER (moves) AS archived_rows,
    count(*) FILTER (NOT moves) AS kept_rows, count(*) FILTER (is_due AND is_undecided) AS held_rows,
    coalesce(sum(amount) FILTER (moves), 0)::DECIMAL(20, 2) AS archived_amount
FROM judged
GROUP BY ALL
