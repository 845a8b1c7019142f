SELECT count(*) AS total_txns, min(txn_time) AS start_time, max(txn_time) AS end_time,
    (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS span_seconds, span_seconds / total_txns AS seconds_per_txn
FROM all_transactions
HAVING start_time IS NOT NULL
