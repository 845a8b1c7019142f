-- The three stores are rebuilt from the input topic and hide the stored tables of the same names.
WITH all_transactions AS (FROM ${latest_accepted_events}),
frauds AS (
    SELECT DISTINCT coalesce(transaction_id, 0) AS transaction_id
    FROM ${decoded_events}
    WHERE amount > 90000 AND amount < 99999999.995 AND coalesce(length(location_code), 0) <= 10
),
frauds_hf AS (SELECT user_id, window_end AS alert_time FROM ${closed_frequency_alerts}),
sizes AS (
    SELECT 'stream_amount' AS detector, count(*) AS alert_rows FROM frauds
    UNION ALL SELECT 'stream_hf', count(*) FROM frauds_hf
    UNION ALL SELECT 'batch_amount', count(*) FROM all_transactions WHERE amount > 90000
    UNION ALL SELECT 'batch_hf', count(*) FROM ${batch_window_counts} WHERE txn_count > 3
)
SELECT * FROM sizes JOIN ${detector_counts} USING (detector)
