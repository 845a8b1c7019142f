-- The true numbers of users that the daily sketches estimate.
WITH visits AS (
    SELECT txn_time::DATE AS visit_date, user_id, amount > 90000 AS is_large
    FROM all_transactions WHERE user_id IS NOT NULL AND txn_time IS NOT NULL
)
SELECT txn_date, count(*) FILTER (visit_date = txn_date) AS txn_count,
    count(DISTINCT user_id) FILTER (visit_date = txn_date) AS users_day,
    count(DISTINCT user_id) AS users_7d,
    count(DISTINCT user_id) FILTER (is_large AND visit_date = txn_date) AS alerted_users_day,
    count(DISTINCT user_id) FILTER (is_large) AS alerted_users_7d
FROM (SELECT DISTINCT visit_date AS txn_date FROM visits) JOIN visits ON visit_date BETWEEN txn_date - 6 AND txn_date
GROUP BY txn_date
