WITH states AS (
    SELECT *, false AS is_new FROM all_transactions
    UNION ALL SELECT *, true FROM ${store_all_transactions}
), amounts AS (
    SELECT transaction_id, max(amount) FILTER (NOT is_new) AS old_amount, max(amount) FILTER (is_new) AS new_amount
    FROM states GROUP BY ALL
), counts AS (
    SELECT user_id, time_bucket(INTERVAL 5 MINUTE, txn_time) AS window_start,
        count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
    FROM states WHERE txn_time IS NOT NULL GROUP BY ALL
), differences AS (
    SELECT 'amount' AS rule_name, *, (old_amount > 90000) IS TRUE AS alerted, (new_amount > 90000) IS TRUE AS alerts
    FROM amounts WHERE old_amount IS DISTINCT FROM new_amount
    UNION ALL BY NAME
    SELECT 'frequency' AS rule_name, *, old_count > 3 AS alerted, new_count > 3 AS alerts
    FROM counts WHERE old_count <> new_count
)
SELECT rule_name, transaction_id, user_id, window_start,
    CASE WHEN NOT alerted THEN 'added' WHEN NOT alerts THEN 'withdrawn' ELSE 'changed' END AS change_type,
    old_amount, new_amount, old_count, new_count
FROM differences
WHERE alerted OR alerts
