WITH RECURSIVE members AS (
    SELECT *, EXISTS (
        FROM all_transactions t JOIN review_labels USING (transaction_id) WHERE t.user_id = m.user_id AND is_fraud
    ) AS confirmed
    FROM ${meeting_members} m
), scores AS (
    SELECT DISTINCT 0 AS step, user_id, confirmed, confirmed::DOUBLE AS risk_score FROM members
    UNION ALL
    SELECT step + 1, user_id, confirmed, confirmed::DOUBLE / 2 + avg(meeting_score) / 2
    FROM (
        SELECT scores.*, avg(risk_score) OVER (PARTITION BY meeting) AS meeting_score
        FROM scores JOIN members USING (user_id) WHERE step < 10
    )
    GROUP BY step, user_id, confirmed
)
SELECT user_id, confirmed, risk_score FROM scores WHERE step = 10
