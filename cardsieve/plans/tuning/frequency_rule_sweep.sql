WITH grid AS (
    SELECT window_minutes, unnest([2, 3, 5, 10]) AS count_threshold
    FROM (SELECT unnest([1, 5, 15, 60]) AS window_minutes)
), windows AS (
    SELECT window_minutes, user_id, time_bucket(to_minutes(window_minutes), txn_time) AS window_start, count(*) AS size
    FROM (SELECT *, unnest([1, 5, 15, 60]) AS window_minutes FROM all_transactions WHERE txn_time IS NOT NULL)
    GROUP BY ALL
)
SELECT grid.*, count(size) AS flagged_windows, coalesce(sum(size), 0)::BIGINT AS flagged_txns,
    count(DISTINCT [user_id]) FILTER (size IS NOT NULL) AS flagged_users
FROM grid LEFT JOIN windows ON windows.window_minutes = grid.window_minutes AND size > count_threshold
GROUP BY ALL
