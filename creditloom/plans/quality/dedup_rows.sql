-- Each different account with how often it was reported.
-- uses: finite_accounts
SELECT *, count(*) AS copies FROM finite_accounts GROUP BY ALL
