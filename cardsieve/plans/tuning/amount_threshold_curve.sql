WITH amounts AS (
    SELECT amount AS threshold, count(*) FILTER (is_fraud) AS fraud_count, count(*) FILTER (NOT is_fraud) AS other_count
    FROM all_transactions JOIN review_labels USING (transaction_id)
    WHERE amount IS NOT NULL AND is_fraud IS NOT NULL
    GROUP BY amount
), counts AS (
    SELECT threshold,
        (sum(fraud_count) OVER () - sum(fraud_count) OVER up_to)::BIGINT AS tp,
        (sum(other_count) OVER () - sum(other_count) OVER up_to)::BIGINT AS fp,
        (sum(fraud_count) OVER up_to)::BIGINT AS fn, (sum(other_count) OVER up_to)::BIGINT AS tn
    FROM amounts
    WINDOW up_to AS (ORDER BY threshold)
)
SELECT *, tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
    fp / greatest(fp + tn, 1) AS false_alarm_rate, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM counts
