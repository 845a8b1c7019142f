WITH events AS (FROM ${decoded_events})
SELECT large.msg_offset, large.transaction_id, large.user_id, large.event_time,
    count(*) AS probe_count, min(probe.event_time) AS first_probe_time
FROM events large
JOIN events probe ON probe.user_id = large.user_id
    AND probe.event_time >= large.event_time - INTERVAL 15 MINUTE AND probe.event_time < large.event_time
WHERE large.amount > 90000 AND probe.amount > 0 AND probe.amount <= 100
GROUP BY ALL
