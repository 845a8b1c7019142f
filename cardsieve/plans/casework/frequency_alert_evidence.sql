SELECT a.user_id, a.alert_time, count(transaction_id) AS evidence_count,
    count(*) FILTER (amount > 90000) AS large_count, count(DISTINCT location_code) AS location_count,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount,
    first(transaction_id ORDER BY txn_time, transaction_id) AS first_transaction_id,
    last(transaction_id ORDER BY txn_time, transaction_id) AS last_transaction_id
FROM (SELECT DISTINCT user_id, alert_time FROM frauds_hf WHERE user_id IS NOT NULL AND alert_time IS NOT NULL) a
LEFT JOIN all_transactions t ON t.user_id = a.user_id
    AND t.txn_time >= a.alert_time - INTERVAL 15 MINUTE AND t.txn_time < a.alert_time
GROUP BY ALL
