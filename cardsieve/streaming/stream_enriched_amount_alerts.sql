SELECT msg_offset, transaction_id, user_id, amount, event_time,
    (SELECT count(*) FROM all_transactions t WHERE t.user_id = e.user_id) AS history_count,
    (SELECT max(t.amount) FROM all_transactions t WHERE t.user_id = e.user_id) AS history_max,
    EXISTS (FROM all_transactions t WHERE t.user_id = e.user_id AND t.location_code = e.location_code)
        AS known_location,
    (SELECT count(*) FROM frauds f WHERE f.user_id = e.user_id) AS earlier_alerts
FROM ${decoded_events} e
WHERE amount > 90000
