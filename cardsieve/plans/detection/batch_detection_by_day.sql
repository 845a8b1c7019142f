WITH bursts AS (
    SELECT window_start::DATE AS txn_date, count(*) AS alerts
    FROM ${batch_window_counts} WHERE txn_count > 3 GROUP BY ALL
)
SELECT txn_time::DATE AS txn_date, count(*) AS txn_count, count(*) FILTER (amount > 90000) AS amount_alerts,
    count(*) FILTER (amount <= 90000) AS valid_count, coalesce(max(alerts), 0) AS frequency_alerts,
    count(*) FILTER (amount IS NULL) AS null_amounts
FROM all_transactions LEFT JOIN bursts ON bursts.txn_date = txn_time::DATE
GROUP BY txn_time::DATE
