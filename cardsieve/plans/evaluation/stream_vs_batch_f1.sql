WITH labelled AS (FROM ${label_transactions}),
judged AS (
    SELECT 'Amount Fraud' AS rule_name, is_fraud_amount AS truth,
        stream_pred_amount AS stream, batch_pred_amount AS batch
    FROM labelled
    UNION ALL SELECT 'High Frequency Fraud', is_fraud_hf, stream_pred_hf, batch_pred_hf FROM labelled
    UNION ALL SELECT unnest(['Amount Fraud', 'High Frequency Fraud']), NULL, NULL, NULL
)
SELECT rule_name,
    2 * count(*) FILTER (truth = 1 AND stream = 1) / greatest(sum(truth + stream), 1) AS stream_f1,
    2 * count(*) FILTER (truth = 1 AND batch = 1) / greatest(sum(truth + batch), 1) AS batch_f1,
    count(*) FILTER (stream = truth AND batch <> truth) AS only_stream_right,
    count(*) FILTER (batch = truth AND stream <> truth) AS only_batch_right
FROM judged
GROUP BY rule_name
