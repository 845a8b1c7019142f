WITH decided AS (
    SELECT CASE WHEN amount <= 100 THEN 'tiny' WHEN amount <= 10000 THEN 'small' WHEN amount <= 90000 THEN 'medium'
            ELSE 'large' END AS amount_band,
        (hour(txn_time) // 6)::INT AS day_part, location_code, in_burst, is_fraud,
        txn_time >= '2026-02-23' AS is_test, NOT is_test AND reviewed_at < '2026-02-23' AS is_training
    FROM ${flagged_transactions} JOIN review_labels USING (transaction_id)
    WHERE amount IS NOT NULL AND txn_time IS NOT NULL AND is_fraud IS NOT NULL
), qualifying AS (
    SELECT amount_band, day_part, location_code, in_burst,
        count(*) FILTER (is_training) AS train_count, count(*) FILTER (is_training AND is_fraud) AS train_frauds,
        count(*) FILTER (is_test) AS test_count, count(*) FILTER (is_test AND is_fraud) AS test_frauds,
        grouping(amount_band, day_part, location_code, in_burst) AS left_out
    FROM decided
    GROUP BY CUBE (amount_band, day_part, location_code, in_burst)
    HAVING left_out < 15 AND (location_code IS NOT NULL OR grouping(location_code) = 1)
        AND train_count >= 20 AND 2 * train_frauds >= train_count
)
SELECT * EXCLUDE left_out, test_frauds / nullif(test_count, 0) AS test_precision
FROM qualifying whole
WHERE NOT EXISTS (
    FROM qualifying part
    WHERE part.left_out <> whole.left_out
        AND (part.amount_band IS NULL OR part.amount_band = whole.amount_band)
        AND (part.day_part IS NULL OR part.day_part = whole.day_part)
        AND (part.location_code IS NULL OR part.location_code = whole.location_code)
        AND (part.in_burst IS NULL OR part.in_burst = whole.in_burst)
)
