WITH truths AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, txn_time) AS time_window FROM ${flagged_transactions}
)
SELECT transaction_id, user_id, amount, txn_time, location_code, time_window,
    is_large::INT AS is_fraud_amount,
    CASE WHEN user_id IS NOT NULL AND txn_time IS NOT NULL THEN in_burst::INT END AS is_fraud_hf,
    EXISTS (FROM frauds f WHERE f.transaction_id = t.transaction_id)::INT AS stream_pred_amount,
    EXISTS (
        FROM frauds_hf a WHERE a.user_id = t.user_id AND time_bucket(INTERVAL 5 MINUTE, a.alert_time) = t.time_window
    )::INT AS stream_pred_hf,
    is_large::INT AS batch_pred_amount,
    EXISTS (FROM truths other WHERE other.user_id = t.user_id AND other.in_burst)::INT AS batch_pred_hf
FROM truths t
