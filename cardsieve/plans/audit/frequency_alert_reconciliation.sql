WITH recounted AS (
    SELECT user_id, time_bucket(INTERVAL 15 MINUTE, txn_time) + INTERVAL 15 MINUTE AS window_end, count(*) AS payments
    FROM all_transactions WHERE user_id IS NOT NULL AND txn_time IS NOT NULL GROUP BY ALL
), alerted AS (
    SELECT user_id, alert_time AS window_end, count(*) AS alerts, max(txn_count) AS alert_count
    FROM frauds_hf WHERE user_id IS NOT NULL AND alert_time IS NOT NULL GROUP BY ALL
)
SELECT user_id, window_end, coalesce(payments, 0) AS stored_count, coalesce(alerts, 0) AS alert_rows, alert_count,
    CASE
        WHEN alert_rows = 0 THEN 'missed'
        WHEN stored_count <= 3 THEN 'unsupported'
        WHEN alert_count = stored_count THEN 'matched'
        ELSE 'count_differs'
    END AS finding
FROM recounted FULL JOIN alerted USING (user_id, window_end)
WHERE stored_count > 3 OR alert_rows > 0
