-- All account features of each borrower.
-- uses: credit_type_counts, loan_rollup, overdue_rollup, payment_rollup, account_date_rollup
SELECT * FROM credit_type_counts
LEFT JOIN loan_rollup USING (uid)
LEFT JOIN overdue_rollup USING (uid)
LEFT JOIN payment_rollup USING (uid)
LEFT JOIN account_date_rollup USING (uid)
