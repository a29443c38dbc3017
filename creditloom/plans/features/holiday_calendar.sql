-- The observed US federal holidays over the period that the accounts span.
-- uses: read_accounts
WITH span AS (
    SELECT min(opened) AS first_day, coalesce(max(closed), DATE '2021-01-01') AS final_day
    FROM read_accounts
    WHERE NOT bad_open_date AND NOT bad_closed_date
), days AS (
    SELECT *, unnest(generate_series(first_day - 1, final_day + 1, INTERVAL 1 DAY))::DATE AS d FROM span
), observed AS (
    SELECT first_day, final_day, d + CASE isodow(d) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END AS holiday_date,
        isodow(d) > 5 AS is_moved
    FROM (SELECT *, concat_ws(' ', (day(d) + 6) // 7, dayname(d), monthname(d)) AS nth_weekday FROM days)
    WHERE strftime(d, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
        OR nth_weekday IN ('3 Monday February', '1 Monday September', '2 Monday October', '4 Thursday November')
        OR nth_weekday = '3 Monday January' AND year(d) >= 1986
        OR isodow(d) = 1 AND month(d) = 5 AND month(d + 7) = 6
)
SELECT holiday_date, is_moved FROM observed WHERE holiday_date BETWEEN first_day AND final_day
