SELECT transaction_id, t.user_id, amount, txn_time, alert_time,
    (epoch_us(txn_time) - epoch_us(alert_time)) // 1000000 AS seconds_after
FROM all_transactions t ASOF JOIN frauds_hf a ON a.user_id = t.user_id AND t.txn_time >= a.alert_time
WHERE txn_time < alert_time + INTERVAL 24 HOUR
