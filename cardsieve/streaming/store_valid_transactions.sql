SELECT * FROM valid_transactions
UNION ALL
SELECT transaction_id, user_id, stored_amount, whole_second, stored_location
FROM ${message_fields} ANTI JOIN valid_transactions USING (transaction_id)
WHERE source_table = 'valid_messages'
    AND transaction_id IS NOT NULL
    AND (user_id IS NOT NULL OR user_type = 'NULL')
    AND (stored_amount IS NOT NULL OR amount_type = 'NULL')
    AND whole_second IS NOT NULL AND (time_tail = '' OR time_tail LIKE '.%')
    AND (stored_location IS NOT NULL OR location_type = 'NULL')
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY transaction_id)
