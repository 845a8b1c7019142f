-- Every message of the four topics: the JSON type of each key (null if absent), and its value if usable.
WITH messages AS (
    SELECT 'transaction_events' AS source_table, * FROM transaction_events
    UNION ALL SELECT 'valid_messages', * FROM valid_messages
    UNION ALL SELECT 'amount_alert_messages', * FROM amount_alert_messages
    UNION ALL SELECT 'frequency_alert_messages', * FROM frequency_alert_messages
), documents AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc
    FROM (SELECT *, try(decode(payload)) AS text FROM messages)
), typed AS (
    SELECT *,
        json_type(doc, '/transaction_id') AS id_type,
        json_type(doc, '/user_id') AS user_type,
        json_type(doc, '/amount') AS amount_type,
        json_type(doc, '/timestamp') AS time_type,
        json_type(doc, '/location') AS location_type,
        json_type(doc, '/txn_count') AS count_type,
        json_type(doc, '/reason') AS reason_type,
        doc ->> 'amount' AS amount_text,
        doc ->> 'timestamp' AS timestamp_text,
        doc ->> 'location' AS location_text
    FROM documents
)
SELECT * EXCLUDE (text),
    CASE WHEN id_type LIKE '%BIGINT' THEN try_cast(doc ->> 'transaction_id' AS BIGINT) END AS transaction_id,
    CASE WHEN user_type LIKE '%BIGINT' THEN try_cast(doc ->> 'user_id' AS BIGINT) END AS user_id,
    CASE WHEN count_type LIKE '%BIGINT' THEN try_cast(doc ->> 'txn_count' AS BIGINT) END AS txn_count,
    CASE WHEN amount_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR amount_text IN ('NaN', 'Infinity', '-Infinity')
        THEN try_cast(amount_text AS DOUBLE) END AS wire_amount,
    CASE WHEN amount_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND abs(try_cast(amount_text AS DOUBLE)) < 99999999.995
        THEN try_cast(amount_text AS DECIMAL(10, 2)) END AS stored_amount,
    CASE WHEN regexp_matches(timestamp_text, '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d')
        THEN try_cast(timestamp_text[:19] AS TIMESTAMP) END AS whole_second,
    timestamp_text[20:] AS time_tail,
    CASE WHEN regexp_full_match(time_tail, '(\.\d+)?') THEN whole_second END AS stored_time,
    CASE WHEN whole_second IS NOT NULL AND regexp_full_match(time_tail, '(\.\d{1,6})?')
        THEN try_cast(timestamp_text AS TIMESTAMP) END AS event_time,
    CASE WHEN location_type = 'VARCHAR' AND length(location_text) <= 10 THEN location_text END AS stored_location,
    CASE WHEN reason_type = 'VARCHAR' THEN doc ->> 'reason' END AS reason
FROM typed
