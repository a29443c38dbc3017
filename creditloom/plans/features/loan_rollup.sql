-- Each applicant's loan amounts.
-- uses: distinct_accounts
SELECT uid,
    coalesce(sum(loan_amount), 0) AS loan_amount__sum,
    median(loan_amount) AS loan_amount__median,
    avg(loan_amount) AS loan_amount__mean,
    max(loan_amount) AS loan_amount__max,
    min(loan_amount) AS loan_amount__min,
    count(loan_amount) AS loan_amount__count
FROM distinct_accounts
WHERE uid IS NOT NULL
GROUP BY uid
