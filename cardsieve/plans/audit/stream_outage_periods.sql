WITH large AS (
    SELECT *, transaction_id NOT IN (SELECT transaction_id FROM frauds) AS is_missed
    FROM all_transactions WHERE amount > 90000 AND txn_time IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY txn_time, transaction_id)
        - row_number() OVER (PARTITION BY is_missed ORDER BY txn_time, transaction_id) AS run
    FROM large
)
SELECT first(transaction_id ORDER BY txn_time, transaction_id) AS first_transaction_id,
    min(txn_time) AS start_time, max(txn_time) AS end_time,
    count(*) AS missed_count, sum(amount)::DECIMAL(20, 2) AS missed_amount
FROM numbered
WHERE is_missed
GROUP BY run
HAVING count(*) >= 5
