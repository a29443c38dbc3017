-- The distinct accounts whose log amount is no outlier.
-- uses: distinct_accounts
SELECT * EXCLUDE (x, q1, q3)
FROM (
    SELECT *, quantile_cont(x, 0.25) OVER () AS q1, quantile_cont(x, 0.75) OVER () AS q3
    FROM (SELECT *, CASE WHEN loan_amount > -1 THEN ln(loan_amount + 1) END AS x FROM distinct_accounts)
)
WHERE x IS NULL OR x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
