-- All amounts of each location in order, in which the rank of an estimated percentile can be looked up.
SELECT location_code, list(amount ORDER BY amount) AS amounts
FROM all_transactions WHERE amount IS NOT NULL
GROUP BY location_code
