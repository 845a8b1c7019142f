WITH tallies AS (
    SELECT location_code, count(*) AS n, count(*) FILTER (is_fraud) AS fraud_count, fraud_count / n AS p,
        coalesce(sum(amount) FILTER (is_fraud), 0)::DECIMAL(20, 2) AS fraud_amount
    FROM all_transactions JOIN review_labels USING (transaction_id)
    WHERE location_code IS NOT NULL AND is_fraud IS NOT NULL
    GROUP BY location_code
), rated AS (
    SELECT location_code, n AS verdict_count, fraud_count, fraud_amount, p AS fraud_share,
        (p + 9 / (2 * n) - 3 * sqrt(p * (1 - p) / n + 9 / (4 * n * n))) / (1 + 9 / n) AS fraud_share_low,
        sum(fraud_count) OVER () / sum(n) OVER () AS overall_share
    FROM tallies
)
SELECT *, fraud_count > 0 AND fraud_share_low > overall_share AS is_risky FROM rated
