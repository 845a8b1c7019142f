WITH cases AS (
    SELECT txn_date, user_id, count(*) AS open_count, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS open_amount
    FROM ${flagged_transactions} LEFT JOIN review_labels USING (transaction_id)
    WHERE user_id IS NOT NULL AND txn_time IS NOT NULL AND (is_large OR in_burst) AND is_fraud IS NULL
    GROUP BY ALL
)
SELECT txn_date, (row_number() OVER (PARTITION BY txn_date ORDER BY open_amount DESC, user_id))::INT AS queue_rank,
    user_id, open_count, open_amount
FROM cases
QUALIFY queue_rank <= 20
