WITH payments AS (
    SELECT transaction_id, user_id, txn_time, amount,
        transaction_id IN (SELECT transaction_id FROM frauds) AS seen_live,
        coalesce(amount > 90000, false) AS seen_batch
    FROM all_transactions
    UNION ALL
    SELECT transaction_id, user_id, txn_time, amount, true, false
    FROM frauds ANTI JOIN all_transactions USING (transaction_id)
), sightings AS (
    SELECT user_id, alert_time, true AS is_live FROM frauds_hf
    UNION ALL
    SELECT user_id, time_bucket(INTERVAL 15 MINUTE, min(txn_time)) + INTERVAL 15 MINUTE, false
    FROM all_transactions
    GROUP BY user_id, time_bucket(INTERVAL 5 MINUTE, txn_time)
    HAVING count(*) > 3
)
SELECT 'amount' AS rule_name, transaction_id, user_id, txn_time AS alert_time, amount,
    'Unusual Amount Detected' AS reason, seen_live, seen_batch
FROM payments
WHERE seen_live OR seen_batch
UNION ALL
SELECT 'frequency', NULL, user_id, alert_time, NULL, 'High Transaction Frequency',
    bool_or(is_live), bool_or(NOT is_live)
FROM sightings
WHERE alert_time IS NOT NULL
GROUP BY user_id, alert_time
