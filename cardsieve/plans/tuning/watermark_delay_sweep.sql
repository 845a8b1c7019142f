WITH events AS (
    SELECT *, max(event_time) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM ${decoded_events} WHERE event_time IS NOT NULL
), windows AS (
    SELECT delay_minutes, count(*) AS size, count(*) FILTER (latest >= window_end + to_minutes(delay_minutes)) AS late
    FROM (SELECT *, unnest([0, 5, 15, 60, 360, 1440]) AS delay_minutes FROM events)
    GROUP BY delay_minutes, user_id, window_end
    UNION ALL SELECT unnest([0, 5, 15, 60, 360, 1440]), 0, 0
)
SELECT delay_minutes, sum(size)::BIGINT AS message_count, sum(late)::BIGINT AS late_messages,
    count(*) FILTER (size > 3) AS full_alerts, count(*) FILTER (size > 3 AND size - late <= 3) AS lost_alerts
FROM windows
GROUP BY delay_minutes
