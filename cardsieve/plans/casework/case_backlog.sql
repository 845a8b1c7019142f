WITH cases AS (
    SELECT amount, txn_date AS opened_on,
        CASE WHEN is_fraud IS NULL THEN NULL WHEN reviewed_at > txn_time THEN reviewed_at::DATE ELSE txn_date END
            AS closed_on
    FROM ${flagged_transactions} LEFT JOIN review_labels USING (transaction_id)
    WHERE txn_time IS NOT NULL AND (is_large OR in_burst)
), days AS (
    SELECT opened_on AS case_date FROM cases UNION SELECT closed_on FROM cases
)
SELECT case_date,
    count(*) FILTER (opened_on = case_date) AS opened_count,
    count(*) FILTER (closed_on = case_date) AS closed_count,
    count(*) FILTER (closed_on IS NULL OR closed_on > case_date) AS open_count,
    coalesce(sum(amount) FILTER (closed_on IS NULL OR closed_on > case_date), 0)::DECIMAL(20, 2) AS open_amount
FROM days JOIN cases ON opened_on <= case_date
GROUP BY case_date
