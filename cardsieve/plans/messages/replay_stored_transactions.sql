SELECT transaction_id, row_number() OVER (ORDER BY txn_time NULLS LAST, transaction_id) AS replay_position,
    strftime(txn_time, '%Y-%m-%d %H:%M:%S') AS timestamp_text,
    concat(
        '{"transaction_id":', transaction_id,
        ',"user_id":', coalesce(user_id::VARCHAR, 'null'),
        ',"amount":', coalesce(amount::VARCHAR, 'null'),
        ',"timestamp":', coalesce(to_json(timestamp_text)::VARCHAR, 'null'),
        ',"location":', coalesce(to_json(location_code)::VARCHAR, 'null'), '}'
    ) AS message
FROM all_transactions
