-- The accounts that training keeps.
-- uses: accounts_within_fences, contradictory_closed_loans
SELECT * FROM accounts_within_fences EXCEPT SELECT * FROM contradictory_closed_loans
