WITH decided AS (
    SELECT location_code, amount, is_fraud FROM all_transactions JOIN review_labels USING (transaction_id)
    WHERE amount IS NOT NULL AND location_code IS NOT NULL AND is_fraud IS NOT NULL
), candidates AS (
    SELECT location_code, amount AS threshold FROM decided
    UNION SELECT location_code, 90000::DECIMAL(10, 2) FROM decided
), scored AS (
    SELECT location_code, count(*) AS reviewed_count, count(*) FILTER (is_fraud) AS fraud_count, threshold,
        2 * count(*) FILTER (is_fraud AND amount > threshold)
            / greatest(fraud_count + count(*) FILTER (amount > threshold), 1) AS f1_score
    FROM candidates JOIN decided USING (location_code)
    GROUP BY location_code, threshold
)
SELECT s.*, fallback.f1_score AS default_f1
FROM scored s JOIN scored fallback ON fallback.location_code = s.location_code AND fallback.threshold = 90000
WHERE s.threshold = 90000 OR (s.fraud_count >= 5 AND s.reviewed_count - s.fraud_count >= 5)
QUALIFY row_number() OVER (PARTITION BY s.location_code ORDER BY s.f1_score DESC, s.threshold DESC) = 1
