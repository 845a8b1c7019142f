SELECT * FROM frauds_hf
UNION ALL
SELECT user_id, if(count_type IS NULL, 0, txn_count), stored_time,
    if(reason_type IS NULL, 'High Frequency Transactions Detected', reason)
FROM ${message_fields}
WHERE source_table = 'frequency_alert_messages' AND doc IS NOT NULL
    AND (user_id IS NOT NULL OR coalesce(user_type, 'NULL') = 'NULL')
    AND (txn_count IS NOT NULL OR coalesce(count_type, 'NULL') = 'NULL')
    AND (stored_time IS NOT NULL OR coalesce(time_type, 'NULL') = 'NULL')
    AND (reason IS NOT NULL OR coalesce(reason_type, 'NULL') = 'NULL')
