-- The accounts that are outliers neither in log amount nor, after that, in history length.
-- uses: accounts_within_fences
WITH measured AS (
    SELECT *,
        CASE WHEN loan_amount > -1 THEN ln(loan_amount + 1) END AS loan_amount_log,
        CASE WHEN amount_overdue > -1 THEN ln(amount_overdue + 1) END AS amount_overdue_log,
        length(payment_hist_string)::INTEGER AS history_length
    FROM accounts_within_fences
)
SELECT * EXCLUDE (q1, q3)
FROM (
    SELECT *, quantile_cont(history_length, 0.25) OVER () AS q1, quantile_cont(history_length, 0.75) OVER () AS q3
    FROM measured
)
WHERE history_length IS NULL OR history_length BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
