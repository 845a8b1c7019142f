-- The input messages as the transaction store sees them; bad_fields is null for those it accepts.
SELECT msg_offset, arrived_at, transaction_id, user_id, stored_amount AS amount, stored_time AS txn_time,
    stored_location AS location_code,
    CASE WHEN doc IS NULL THEN 'payload' ELSE nullif(concat_ws(',',
        CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
        CASE WHEN user_id IS NULL AND user_type IS DISTINCT FROM 'NULL' THEN 'user_id' END,
        CASE WHEN stored_amount IS NULL AND amount_type IS DISTINCT FROM 'NULL' THEN 'amount' END,
        CASE WHEN stored_time IS NULL AND time_type IS DISTINCT FROM 'NULL' THEN 'timestamp' END,
        CASE WHEN stored_location IS NULL AND location_type IS DISTINCT FROM 'NULL' THEN 'location' END
    ), '') END AS bad_fields
FROM ${message_fields}
WHERE source_table = 'transaction_events'
