-- Activity, holiday, duration and calendar features per account.
-- uses: dated_accounts, holiday_calendar
SELECT uid, credit_type, loan_amount, amount_overdue, opened AS open_date, closed AS closed_date, payment_hist_string,
    closed IS NULL AS is_active,
    opened IN (SELECT holiday_date FROM holiday_calendar) AS opened_on_holiday,
    coalesce(closed IN (SELECT holiday_date FROM holiday_calendar), false) AS closed_on_holiday,
    loan_duration,
    (DATE '2021-01-01' - opened)::INTEGER AS time_since_opened,
    month(opened)::INTEGER AS open_month,
    quarter(opened)::INTEGER AS open_quarter,
    year(opened)::INTEGER AS open_year,
    isodow(opened) > 5 AS opened_on_weekend
FROM dated_accounts
