WITH accepted AS (
    SELECT msg_offset, if(id_type IS NULL, 0, transaction_id) AS transaction_id, user_id,
        if(amount_type IS NULL, 0, stored_amount)::DECIMAL(10, 2) AS amount, stored_time, stored_location,
        if(reason_type IS NULL, 'Unusual Amount Detected', reason) AS reason
    FROM ${message_fields} m
    WHERE source_table = 'amount_alert_messages' AND doc IS NOT NULL
        AND (m.transaction_id IS NOT NULL OR id_type IS NULL)
        AND (user_id IS NOT NULL OR coalesce(user_type, 'NULL') = 'NULL')
        AND (stored_amount IS NOT NULL OR coalesce(amount_type, 'NULL') = 'NULL')
        AND (stored_time IS NOT NULL OR coalesce(time_type, 'NULL') = 'NULL')
        AND (stored_location IS NOT NULL OR coalesce(location_type, 'NULL') = 'NULL')
        AND (m.reason IS NOT NULL OR coalesce(reason_type, 'NULL') = 'NULL')
)
SELECT * FROM frauds
UNION ALL
SELECT * EXCLUDE (msg_offset) FROM accepted ANTI JOIN frauds USING (transaction_id)
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY transaction_id)
