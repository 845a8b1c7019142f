WITH found AS (
    SELECT *, transaction_id IN (SELECT transaction_id FROM valid_transactions) AS in_valid,
        transaction_id IN (SELECT transaction_id FROM frauds) AS in_alerts
    FROM all_transactions
)
SELECT txn_time::DATE AS txn_date,
    CASE WHEN amount > 90000 THEN 'alert' WHEN amount <= 90000 THEN 'valid' ELSE 'none' END AS expected_route,
    count(*) AS txn_count,
    count(*) FILTER (in_valid AND NOT in_alerts) AS only_valid,
    count(*) FILTER (in_alerts AND NOT in_valid) AS only_alert,
    count(*) FILTER (in_valid AND in_alerts) AS in_both,
    count(*) FILTER (NOT in_valid AND NOT in_alerts) AS in_neither,
    coalesce(sum(amount) FILTER (NOT in_valid AND NOT in_alerts), 0)::DECIMAL(20, 2) AS unrouted_amount
FROM found
GROUP BY ALL
