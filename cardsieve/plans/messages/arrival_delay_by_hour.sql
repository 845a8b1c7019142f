SELECT time_bucket(INTERVAL 1 HOUR, arrived_at) AS hour_start, count(*) AS message_count,
    count(*) FILTER (arrived_at > event_time + INTERVAL 15 MINUTE) AS delayed_count,
    count(*) FILTER (arrived_at < event_time) AS ahead_count,
    min(epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS min_delay_seconds,
    max(epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS max_delay_seconds
FROM ${decoded_events}
WHERE event_time IS NOT NULL
GROUP BY hour_start
