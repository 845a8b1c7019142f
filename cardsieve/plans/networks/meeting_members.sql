-- The users of each location and 5-minute window in which several of them paid a large amount.
SELECT * FROM (
    SELECT DISTINCT {location: location_code, start: time_bucket(INTERVAL 5 MINUTE, txn_time)} AS meeting, user_id
    FROM all_transactions
    WHERE amount > 90000 AND user_id IS NOT NULL AND location_code IS NOT NULL AND txn_time IS NOT NULL
)
QUALIFY count(*) OVER (PARTITION BY meeting) > 1
