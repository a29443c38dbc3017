-- The non-null amounts of the distinct accounts and enquiries.
-- uses: distinct_accounts, distinct_enquiries
SELECT * FROM (
    SELECT 'loan_amount' AS measure, loan_amount AS amount FROM distinct_accounts
    UNION ALL
    SELECT 'amount_overdue', amount_overdue FROM distinct_accounts
    UNION ALL
    SELECT 'enquiry_amt', enquiry_amt FROM distinct_enquiries
)
WHERE amount IS NOT NULL
