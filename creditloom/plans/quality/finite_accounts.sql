-- All accounts, with NaN and infinite amounts as null and -0.0 as 0.0.
SELECT * REPLACE (
    CASE WHEN isfinite(loan_amount) THEN loan_amount + 0.0 END AS loan_amount,
    CASE WHEN isfinite(amount_overdue) THEN amount_overdue + 0.0 END AS amount_overdue)
FROM accounts
