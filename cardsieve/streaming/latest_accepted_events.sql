-- The last acceptable input message of each transaction.
SELECT transaction_id, user_id, amount, txn_time, location_code
FROM ${validated_events}
WHERE bad_fields IS NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY transaction_id)
