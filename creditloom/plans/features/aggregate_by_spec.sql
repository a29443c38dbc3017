-- The loan book by credit type.
-- uses: distinct_accounts
SELECT credit_type,
    coalesce(sum(loan_amount), 0) AS loan_amount__sum,
    avg(loan_amount) AS loan_amount__mean,
    median(loan_amount) AS loan_amount__median,
    min(loan_amount) AS loan_amount__min,
    max(loan_amount) AS loan_amount__max,
    count(loan_amount) AS loan_amount__count,
    first(loan_amount ORDER BY same_amount DESC, loan_amount) AS loan_amount__mode,
    count(*) FILTER (amount_overdue > 0) AS amount_overdue__positive_count,
    count(*) FILTER (amount_overdue > 0) / count(*) AS amount_overdue__positive_share
FROM (SELECT *, count(loan_amount) OVER (PARTITION BY credit_type, loan_amount) AS same_amount FROM distinct_accounts)
WHERE credit_type IS NOT NULL
GROUP BY credit_type
