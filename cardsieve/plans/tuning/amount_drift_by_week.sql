WITH amounts AS (
    SELECT date_trunc('week', txn_time)::DATE AS week_start, amount FROM all_transactions
    WHERE amount IS NOT NULL AND txn_time IS NOT NULL
), both_weeks AS (
    SELECT week_start, amount, 1 AS own, 0 AS earlier FROM amounts
    UNION ALL SELECT week_start + 7, amount, 0, 1 FROM amounts
), gaps AS (
    SELECT *, abs(
        sum(own) OVER up_to / nullif(sum(own) OVER week, 0)
            - sum(earlier) OVER up_to / nullif(sum(earlier) OVER week, 0)
    ) AS gap
    FROM both_weeks
    WINDOW week AS (PARTITION BY week_start), up_to AS (PARTITION BY week_start ORDER BY amount)
)
SELECT week_start, count(*) FILTER (own = 1) AS txn_count,
    count(*) FILTER (own = 1 AND amount > 90000) / txn_count AS alert_share, max(gap) AS drift
FROM gaps
GROUP BY week_start
HAVING txn_count > 0
