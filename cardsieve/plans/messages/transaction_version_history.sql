WITH records AS (
    SELECT transaction_id, user_id, amount, txn_time, location_code, msg_offset AS from_offset
    FROM ${validated_events} WHERE bad_fields IS NULL
), entries AS (
    SELECT * FROM records
    UNION ALL SELECT *, NULL FROM all_transactions SEMI JOIN records USING (transaction_id)
), versions AS (
    SELECT * FROM entries
    QUALIFY (user_id, amount, txn_time, location_code) IS DISTINCT FROM
        lag((user_id, amount, txn_time, location_code))
            OVER (PARTITION BY transaction_id ORDER BY from_offset NULLS FIRST)
)
SELECT transaction_id, (row_number() OVER by_arrival)::INT AS version_number, * EXCLUDE (transaction_id),
    lead(from_offset) OVER by_arrival AS to_offset
FROM versions
WINDOW by_arrival AS (PARTITION BY transaction_id ORDER BY from_offset NULLS FIRST)
