-- Each readable history as monthly days past due, newest first.
-- uses: read_accounts
SELECT uid, credit_type, loan_amount, amount_overdue, open_date, closed_date, payment_hist_string,
    list_reverse(months) AS payments
FROM read_accounts
WHERE months IS NOT NULL
