SELECT 'batch_valid_transactions' AS output_table, *, txn_time AS event_time, NULL::VARCHAR AS reason
FROM all_transactions WHERE amount <= 90000
UNION ALL BY NAME
SELECT 'batch_fraud_amount' AS output_table, transaction_id, user_id, amount, 'Unusual Amount Detected' AS reason
FROM all_transactions WHERE amount > 90000
UNION ALL BY NAME
SELECT 'batch_fraud_highfreq' AS output_table, user_id, 'High Transaction Frequency' AS reason
FROM ${batch_window_counts} WHERE txn_count > 3
