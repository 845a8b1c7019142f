WITH events AS (FROM ${decoded_events} WHERE event_time IS NOT NULL),
closings AS (
    SELECT w.window_end, min(e.msg_offset) AS closing_offset, arg_min(e.arrived_at, e.msg_offset) AS closed_at
    FROM (SELECT DISTINCT window_end FROM events) w
    LEFT JOIN events e ON e.event_time >= w.window_end + INTERVAL 15 MINUTE
    GROUP BY w.window_end
)
SELECT user_id, window_end, arrived_at AS decided_at, closed_at,
    (epoch_us(closed_at) - epoch_us(arrived_at)) / 1e6 AS wait_seconds
FROM events JOIN closings USING (window_end)
WHERE closing_offset IS NULL OR msg_offset < closing_offset
QUALIFY row_number() OVER (PARTITION BY user_id, window_end ORDER BY msg_offset) = 4
