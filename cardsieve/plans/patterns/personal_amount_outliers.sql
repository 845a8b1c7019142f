SELECT transaction_id, user_id, amount, count(*) OVER history AS prior_count,
    avg(amount) OVER history AS prior_mean, stddev_samp(amount) OVER history AS prior_stddev
FROM all_transactions
WHERE user_id IS NOT NULL AND txn_time IS NOT NULL AND amount > 0
WINDOW history AS (PARTITION BY user_id ORDER BY epoch_us(txn_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY prior_count >= 5 AND amount > prior_mean + 3 * prior_stddev
