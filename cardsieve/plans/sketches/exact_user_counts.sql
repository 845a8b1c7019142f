-- The true number of transactions of each user.
SELECT user_id, count(*) AS txn_count FROM all_transactions WHERE user_id IS NOT NULL GROUP BY user_id
