-- The age, duration, activity and opening habits of each applicant's accounts.
-- uses: account_date_features
SELECT uid,
    count(*) FILTER (is_active) AS is_active__sum,
    count(*) FILTER (opened_on_holiday) AS opened_on_holiday__sum,
    count(*) FILTER (closed_on_holiday) AS closed_on_holiday__sum,
    avg(loan_duration) AS loan_duration__mean,
    sum(loan_duration)::BIGINT AS loan_duration__sum,
    max(loan_duration)::BIGINT AS loan_duration__max,
    avg(time_since_opened) AS time_since_opened__mean,
    max(time_since_opened)::BIGINT AS time_since_opened__max,
    first(open_month ORDER BY same_month DESC, open_month)::BIGINT AS open_month__,
    first(open_quarter ORDER BY same_quarter DESC, open_quarter)::BIGINT AS open_quarter__,
    first(open_year ORDER BY same_year DESC, open_year)::BIGINT AS open_year__,
    count(*) FILTER (opened_on_weekend) AS opened_on_weekend__sum
FROM (
    SELECT *,
        count(open_month) OVER (PARTITION BY uid, open_month) AS same_month,
        count(open_quarter) OVER (PARTITION BY uid, open_quarter) AS same_quarter,
        count(open_year) OVER (PARTITION BY uid, open_year) AS same_year
    FROM account_date_features
)
WHERE uid IS NOT NULL
GROUP BY uid
