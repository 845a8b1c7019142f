SELECT msg_offset, wire.transaction_id, CASE WHEN bad_fields IS NULL THEN checked.amount END AS stored_amount,
    CASE WHEN wire.amount > 90000 THEN 'alert' WHEN wire.amount <= 90000 THEN 'valid' ELSE 'none' END AS wire_route,
    CASE WHEN stored_amount > 90000 THEN 'alert' WHEN stored_amount <= 90000 THEN 'valid' ELSE 'none' END
        AS stored_route
FROM ${decoded_events} wire JOIN ${validated_events} checked USING (msg_offset)
WHERE wire_route <> stored_route
