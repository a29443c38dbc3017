-- The accounts whose history or dates cannot be read.
-- uses: judged_accounts
SELECT * FROM judged_accounts WHERE reason IS NOT NULL
