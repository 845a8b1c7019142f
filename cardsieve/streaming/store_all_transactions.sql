WITH latest AS (FROM ${latest_accepted_events})
SELECT * FROM latest
UNION ALL
SELECT * FROM all_transactions ANTI JOIN latest USING (transaction_id)
