-- Closed loans that show arrears although their history has no late month.
-- uses: distinct_accounts
SELECT * FROM distinct_accounts
WHERE trim(closed_date, ' ') <> '' AND amount_overdue > 0 AND regexp_full_match(payment_hist_string, '0*')
