SELECT user_id, count(*) AS message_count, count(*) FILTER (amount > 90000) AS alert_count,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time,
    last(location_code ORDER BY event_time, msg_offset) FILTER (event_time IS NOT NULL) AS last_location
FROM ${decoded_events}
WHERE user_id IS NOT NULL
GROUP BY user_id
