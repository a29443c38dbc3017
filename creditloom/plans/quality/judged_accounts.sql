-- The distinct accounts with the first reason to reject them, if any.
-- uses: read_accounts
SELECT uid, credit_type, loan_amount, amount_overdue, open_date, closed_date, payment_hist_string,
    CASE
        WHEN payment_hist_string IS NULL THEN 'null_history'
        WHEN months IS NULL THEN 'bad_history'
        WHEN bad_open_date THEN 'bad_open_date'
        WHEN bad_closed_date THEN 'bad_closed_date' END AS reason
FROM read_accounts
