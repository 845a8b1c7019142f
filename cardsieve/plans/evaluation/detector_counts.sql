-- The confusion counts of the four detectors.
WITH labelled AS (FROM ${label_transactions}),
judged AS (
    SELECT 'stream_amount' AS detector, is_fraud_amount AS truth, stream_pred_amount AS predicted FROM labelled
    UNION ALL SELECT 'batch_amount', is_fraud_amount, batch_pred_amount FROM labelled
    UNION ALL SELECT 'stream_hf', is_fraud_hf, stream_pred_hf FROM labelled
    UNION ALL SELECT 'batch_hf', is_fraud_hf, batch_pred_hf FROM labelled
    UNION ALL SELECT unnest(['stream_amount', 'batch_amount', 'stream_hf', 'batch_hf']), NULL, NULL
)
SELECT detector,
    count(*) FILTER (truth = 1 AND predicted = 1) AS tp, count(*) FILTER (truth = 0 AND predicted = 1) AS fp,
    count(*) FILTER (truth = 1 AND predicted = 0) AS fn, count(*) FILTER (truth = 0 AND predicted = 0) AS tn
FROM judged
GROUP BY detector
