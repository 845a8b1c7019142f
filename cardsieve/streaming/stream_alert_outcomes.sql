WITH alerts AS (
    SELECT msg_offset, transaction_id, user_id, arrived_at AS raised_at, arrived_at + INTERVAL 24 HOUR AS deadline
    FROM ${decoded_events}
    WHERE transaction_id IS NOT NULL AND amount > 90000
), verdicts AS (
    SELECT * FROM review_labels WHERE is_fraud IS NOT NULL AND reviewed_at IS NOT NULL
)
SELECT msg_offset, alerts.transaction_id, user_id, raised_at,
    CASE is_fraud WHEN true THEN 'confirmed' WHEN false THEN 'dismissed' ELSE 'overdue' END AS outcome, reviewed_at
FROM alerts
LEFT JOIN verdicts ON alerts.transaction_id = verdicts.transaction_id AND reviewed_at BETWEEN raised_at AND deadline
WHERE is_fraud IS NOT NULL
    OR deadline < (SELECT max(raised_at) FROM alerts) AND deadline < (SELECT max(reviewed_at) FROM verdicts)
