-- The distinct accounts with readable dates and a duration of at least 0.
-- uses: read_accounts
SELECT *, (coalesce(closed, DATE '2021-01-01') - opened)::INTEGER AS loan_duration
FROM read_accounts
WHERE NOT bad_closed_date AND loan_duration >= 0
