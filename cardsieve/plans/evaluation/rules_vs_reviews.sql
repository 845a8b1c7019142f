WITH judged AS (
    SELECT unnest(['amount', 'frequency', 'either', 'both']) AS rule_name,
        unnest([is_large, in_burst, is_large OR in_burst, is_large AND in_burst]) AS flagged, is_fraud, amount
    FROM ${flagged_transactions} JOIN review_labels USING (transaction_id)
    UNION ALL SELECT unnest(['amount', 'frequency', 'either', 'both']), NULL, NULL, NULL
)
SELECT rule_name,
    count(*) FILTER (is_fraud AND flagged) AS tp, count(*) FILTER (NOT is_fraud AND flagged) AS fp,
    count(*) FILTER (is_fraud AND NOT flagged) AS fn, count(*) FILTER (NOT is_fraud AND NOT flagged) AS tn,
    tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
    coalesce(sum(amount) FILTER (is_fraud AND NOT flagged), 0)::DECIMAL(20, 2) AS missed_amount
FROM judged
GROUP BY rule_name
