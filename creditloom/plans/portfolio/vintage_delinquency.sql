-- Per opening year, the loans that have been late by each month of their life.
-- uses: read_accounts
SELECT year(opened)::INTEGER AS open_year, age::INTEGER AS month_on_book, count(*) AS account_count,
    count(*) FILTER (months[age] > 0) AS late_count,
    count(*) FILTER (list_max(months[:age]) > 0) AS ever_late_count,
    ever_late_count / account_count AS ever_late_share
FROM (SELECT opened, months, generate_subscripts(months, 1) AS age FROM read_accounts WHERE opened IS NOT NULL)
GROUP BY open_year, month_on_book
