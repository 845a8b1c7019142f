WITH covered AS (
    SELECT *, unnest([5, 15]) AS truth_minutes FROM ${covered_transactions}
    WHERE user_id IS NOT NULL AND txn_time IS NOT NULL
), judged AS (
    SELECT truth_minutes, is_covered,
        count(*) OVER (PARTITION BY truth_minutes, user_id, time_bucket(to_minutes(truth_minutes), txn_time)) > 3
            AS truth
    FROM covered
    UNION ALL SELECT unnest([5, 15]), NULL, NULL
)
SELECT truth_minutes,
    count(*) FILTER (truth AND is_covered) AS tp, count(*) FILTER (NOT truth AND is_covered) AS fp,
    count(*) FILTER (truth AND NOT is_covered) AS fn, count(*) FILTER (NOT truth AND NOT is_covered) AS tn,
    tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM judged
GROUP BY truth_minutes
