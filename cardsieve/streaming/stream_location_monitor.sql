SELECT location_code, date_trunc('hour', event_time) AS hour_start, count(*) AS message_count,
    count(*) FILTER (amount > 90000) AS alert_count,
    count(*) FILTER (arrived_at > event_time + INTERVAL 15 MINUTE) AS delayed_count,
    alert_count / message_count AS alert_share
FROM ${decoded_events}
WHERE event_time IS NOT NULL
GROUP BY location_code, hour_start
