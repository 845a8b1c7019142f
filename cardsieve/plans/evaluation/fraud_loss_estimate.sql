WITH payments AS (
    SELECT *, review_chance AS p, greatest(amount, 0) AS x,
        is_fraud IS NOT NULL AND review_chance > 0 AND review_chance <= 1 AS is_reviewed,
        is_reviewed AND is_fraud AS counts
    FROM ${flagged_transactions}
    LEFT JOIN review_labels USING (transaction_id) LEFT JOIN review_chances USING (transaction_id)
    WHERE txn_time IS NOT NULL
)
SELECT date_trunc('week', txn_time)::DATE AS week_start, count(*) AS txn_count,
    count(*) FILTER (is_reviewed) AS reviewed_count,
    coalesce(sum(1 / p) FILTER (counts), 0) AS estimated_frauds,
    coalesce(sum(x) FILTER (counts), 0)::DECIMAL(20, 2) AS confirmed_loss,
    coalesce(sum(x / p) FILTER (counts), 0) AS estimated_loss,
    sqrt(coalesce(sum((1 - p) * (x / p) ** 2) FILTER (counts), 0)) AS loss_std_error,
    coalesce(sum(x / p) FILTER (counts AND NOT is_large AND NOT in_burst), 0) AS estimated_missed_loss
FROM payments
GROUP BY ALL
