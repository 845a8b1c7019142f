WITH events AS (FROM ${decoded_events})
SELECT 'fraud-alerts' AS topic, transaction_id, user_id, amount, NULL::VARCHAR AS timestamp_text, location_code,
    NULL::BIGINT AS txn_count, 'Unusual Amount Detected' AS reason
FROM events WHERE amount > 90000
UNION ALL
SELECT 'valid-transactions', transaction_id, user_id, amount, timestamp_text, location_code, NULL, NULL
FROM events WHERE amount <= 90000
UNION ALL
SELECT 'fraud-alert-hf', NULL, user_id, NULL, strftime(window_end, '%Y-%m-%d %H:%M:%S'), NULL, txn_count,
    'High Transaction Frequency'
FROM ${closed_frequency_alerts}
