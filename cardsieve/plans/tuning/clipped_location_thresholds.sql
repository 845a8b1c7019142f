WITH RECURSIVE kept AS (
    SELECT 0 AS pass, location_code, amount FROM all_transactions
    WHERE amount > 0 AND location_code IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY location_code) >= 30
    UNION ALL
    SELECT pass + 1, location_code, amount FROM kept
    WHERE pass < 10
    WINDOW location AS (PARTITION BY location_code)
    QUALIFY amount <= avg(amount) OVER location + 3 * stddev_samp(amount) OVER location
), passes AS (
    SELECT location_code, pass, count(*) AS size, avg(amount) + 3 * stddev_samp(amount) AS threshold
    FROM kept GROUP BY ALL
)
SELECT location_code, max(size) AS txn_count, min(size) AS kept_count, arg_max(threshold, pass) AS threshold,
    (count(DISTINCT size) - 1)::INT AS active_rounds
FROM passes
GROUP BY location_code
