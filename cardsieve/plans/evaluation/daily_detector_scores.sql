WITH dated AS (FROM ${covered_transactions} WHERE txn_time IS NOT NULL),
judged AS (
    SELECT txn_date, 'stream_amount' AS detector, is_large AS truth,
        transaction_id IN (SELECT transaction_id FROM frauds) AS predicted
    FROM dated
    UNION ALL SELECT txn_date, 'stream_hf_aligned', in_burst, is_covered FROM dated
), days AS (
    SELECT txn_date, detector, count(*) FILTER (truth AND predicted) AS tp,
        count(*) FILTER (NOT truth AND predicted) AS fp, count(*) FILTER (truth AND NOT predicted) AS fn
    FROM judged GROUP BY ALL
)
SELECT *, tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
    sum(tp) OVER week / greatest(sum(tp + fn) OVER week, 1) AS recall_7d
FROM days
WINDOW week AS (PARTITION BY detector ORDER BY txn_date RANGE INTERVAL 6 DAY PRECEDING)
