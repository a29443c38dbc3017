-- Each different account once.
-- uses: finite_accounts
SELECT DISTINCT * FROM finite_accounts
