WITH timed AS (
    SELECT *, min(txn_time) FILTER (is_fraud) OVER (PARTITION BY user_id) AS onset
    FROM all_transactions LEFT JOIN review_labels USING (transaction_id)
    WHERE user_id IS NOT NULL AND txn_time IS NOT NULL
), locations AS (
    SELECT location_code, date_trunc('week', txn_time)::DATE AS week_start, count(DISTINCT user_id) AS visitor_count,
        count(DISTINCT user_id) FILTER (onset <= txn_time + INTERVAL 168 HOUR) AS victim_count
    FROM timed
    WHERE location_code IS NOT NULL AND (onset IS NULL OR onset > txn_time)
    GROUP BY ALL
)
SELECT *, visitor_count * sum(victim_count) OVER week / sum(visitor_count) OVER week AS expected_victims,
    victim_count / nullif(expected_victims, 0) AS lift
FROM locations
WINDOW week AS (PARTITION BY week_start)
