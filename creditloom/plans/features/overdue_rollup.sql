-- Each applicant's arrears.
-- uses: distinct_accounts
SELECT uid,
    coalesce(sum(amount_overdue), 0) AS amount_overdue__sum,
    median(amount_overdue) AS amount_overdue__median,
    avg(amount_overdue) AS amount_overdue__mean,
    max(amount_overdue) AS amount_overdue__max,
    count(*) FILTER (amount_overdue > 0) AS amount_overdue___0,
    count(*) FILTER (amount_overdue > 0) / count(*) AS amount_overdue___1
FROM distinct_accounts
WHERE uid IS NOT NULL
GROUP BY uid
