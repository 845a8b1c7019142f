WITH users AS (
    SELECT user_id FROM all_transactions UNION SELECT user_id FROM frauds UNION SELECT user_id FROM frauds_hf
), bursts AS (FROM ${batch_window_counts} WHERE txn_count > 3)
SELECT u.user_id, count(transaction_id) AS txn_count, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount,
    median(amount::DECIMAL(12, 4))::DOUBLE AS median_amount, count(*) FILTER (amount > 90000) AS large_count,
    (SELECT count(*) FROM bursts b WHERE b.user_id = u.user_id) AS flagged_windows,
    max(txn_time) AS last_txn_time,
    (SELECT count(*) FROM frauds f WHERE f.user_id = u.user_id) AS amount_alerts,
    (SELECT count(DISTINCT alert_time) FROM frauds_hf a WHERE a.user_id = u.user_id) AS frequency_alerts
FROM users u LEFT JOIN all_transactions t ON t.user_id = u.user_id
WHERE u.user_id IS NOT NULL
GROUP BY u.user_id
