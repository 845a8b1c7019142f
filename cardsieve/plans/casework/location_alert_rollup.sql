SELECT ['location_day', 'location', 'day', 'total'][1 + grouping(location_code, txn_date)] AS grain,
    location_code, txn_date, count(*) AS txn_count, count(*) FILTER (is_large OR in_burst) AS flagged_count,
    count(DISTINCT user_id) FILTER (is_large OR in_burst) AS flagged_users,
    coalesce(sum(amount) FILTER (is_large OR in_burst), 0)::DECIMAL(20, 2) AS flagged_amount,
    flagged_count / txn_count AS flagged_share
FROM ${flagged_transactions}
GROUP BY CUBE (location_code, txn_date)
HAVING count(*) > 0
