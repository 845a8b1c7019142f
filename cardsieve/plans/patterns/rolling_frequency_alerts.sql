SELECT transaction_id, user_id, txn_time,
    count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(txn_time) RANGE 299999999 PRECEDING) AS rolling_count,
    NOT in_burst AS missed_by_fixed
FROM ${flagged_transactions}
WHERE user_id IS NOT NULL AND txn_time IS NOT NULL
QUALIFY rolling_count > 3
