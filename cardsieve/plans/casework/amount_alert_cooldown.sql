WITH RECURSIVE large AS (
    FROM all_transactions WHERE amount > 90000 AND user_id IS NOT NULL AND txn_time IS NOT NULL
), sent AS (
    SELECT user_id, min(txn_time) AS sent_at FROM large GROUP BY user_id
    UNION ALL
    SELECT user_id, min(txn_time) FROM sent JOIN large USING (user_id)
    WHERE txn_time >= sent_at + INTERVAL 15 MINUTE
    GROUP BY user_id
)
SELECT first(transaction_id ORDER BY txn_time, transaction_id) AS transaction_id, large.user_id, sent_at AS txn_time,
    count(*) - 1 AS folded_count, sum(amount)::DECIMAL(20, 2) AS total_amount
FROM large ASOF JOIN sent ON sent.user_id = large.user_id AND large.txn_time >= sent.sent_at
GROUP BY large.user_id, sent_at
