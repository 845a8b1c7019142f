SELECT *, count(*) OVER (PARTITION BY user_id, alert_time) AS copies
FROM frauds_hf
WHERE user_id IS NOT NULL AND alert_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, alert_time ORDER BY txn_count DESC NULLS LAST, reason NULLS LAST) = 1
UNION ALL
SELECT *, 1 FROM frauds_hf WHERE user_id IS NULL OR alert_time IS NULL
