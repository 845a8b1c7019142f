WITH flagged AS (
    SELECT *, window_start - lag(window_start) OVER (PARTITION BY user_id ORDER BY window_start) AS step
    FROM ${batch_window_counts} WHERE txn_count > 3
), numbered AS (
    SELECT *, count(*) FILTER (step > INTERVAL 5 MINUTE) OVER (PARTITION BY user_id ORDER BY window_start) AS episode
    FROM flagged
)
SELECT user_id, min(window_start) AS episode_start, max(window_start) + INTERVAL 5 MINUTE AS episode_end,
    count(*) AS window_count, sum(txn_count)::BIGINT AS txn_count, max(txn_count) AS peak_count,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
FROM numbered
GROUP BY user_id, episode
