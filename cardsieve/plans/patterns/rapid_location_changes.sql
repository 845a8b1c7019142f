WITH visits AS (
    SELECT *, upper(trim(location_code, ' ')) AS place FROM all_transactions
    WHERE user_id IS NOT NULL AND txn_time IS NOT NULL AND place <> ''
), steps AS (
    SELECT transaction_id, user_id, lag(transaction_id) OVER by_time AS previous_transaction_id,
        lag(place) OVER by_time AS from_place, place AS to_place,
        epoch_us(txn_time) - lag(epoch_us(txn_time)) OVER by_time AS gap
    FROM visits
    WINDOW by_time AS (PARTITION BY user_id ORDER BY txn_time, transaction_id)
)
SELECT * EXCLUDE (gap), gap // 1000000 AS gap_seconds FROM steps WHERE from_place <> to_place AND gap <= 300000000
