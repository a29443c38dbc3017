-- Each applicant's account features at the start of the last five quarters.
-- uses: dated_accounts
WITH snapshots AS (
    SELECT *, closed IS NULL OR closed > as_of AS is_active,
        CASE WHEN is_active THEN as_of ELSE closed END - opened AS duration
    FROM (
        SELECT *, unnest(generate_series(DATE '2020-01-01', DATE '2021-01-01', INTERVAL 3 MONTH))::DATE AS as_of
        FROM dated_accounts
    )
    WHERE uid IS NOT NULL AND opened <= as_of
)
SELECT uid, as_of, count(*) AS account_count, count(*) FILTER (is_active) AS is_active__sum,
    avg(duration) AS loan_duration__mean, sum(duration)::BIGINT AS loan_duration__sum,
    max(duration) AS loan_duration__max,
    avg(as_of - opened) AS time_since_opened__mean, max(as_of - opened) AS time_since_opened__max,
    coalesce(sum(loan_amount), 0) AS loan_amount__sum
FROM snapshots
GROUP BY uid, as_of
