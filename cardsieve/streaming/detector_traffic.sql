-- What each output of the live detector has read, published and left open after one backlog.
WITH events AS ${decoded_events}, still_open AS (
    SELECT DISTINCT user_id, window_end FROM events
    WHERE window_end > (SELECT max(event_time) - INTERVAL 15 MINUTE FROM events)
), published AS (
    SELECT topic, count(*) AS messages FROM ${stream_detection_job} GROUP BY topic
)
SELECT topic, (SELECT count(*) FROM transaction_events) AS input_messages, coalesce(messages, 0) AS output_messages,
    if(topic = 'fraud-alert-hf', (SELECT count(*) FROM still_open), 0) AS open_windows
FROM (SELECT unnest(['fraud-alert-hf', 'fraud-alerts', 'valid-transactions']) AS topic)
LEFT JOIN published USING (topic)
