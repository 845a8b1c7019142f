SELECT msg_offset, transaction_id, user_id, amount, location_code,
    coalesce(learned.threshold, 90000)::DECIMAL(10, 2) AS threshold, amount > 90000 AS above_fixed_threshold
FROM ${decoded_events} LEFT JOIN ${learned_location_thresholds} learned USING (location_code)
WHERE amount > coalesce(learned.threshold, 90000)::DOUBLE
