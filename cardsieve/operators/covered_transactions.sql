-- Every transaction, and whether it lies in the 15 minutes before a stored frequency alert of its user.
SELECT *, EXISTS (
    SELECT 1 FROM frauds_hf a
    WHERE a.user_id = t.user_id AND a.alert_time - INTERVAL 15 MINUTE <= t.txn_time AND t.txn_time < a.alert_time
) AS is_covered
FROM ${flagged_transactions} t
