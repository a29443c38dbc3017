-- Nine delinquency features per account.
-- uses: payment_history_decode
SELECT * EXCLUDE (payments),
    payments[1] AS recent_delinquency,
    list_max(payments) AS max_delinquency,
    list_sum(payments) / len(payments) AS avg_delinquency,
    len(list_filter(payments, lambda days: days > 0))::INTEGER AS late_payments,
    coalesce(list_position(list_transform(payments, lambda days: days > 0), true) - 1, len(payments))::INTEGER
        AS consecutive_ontime_payments,
    len(payments)::INTEGER AS total_payments,
    len(list_filter(payments, lambda days: days = 0))::INTEGER AS zero_delinquency_months,
    late_payments / total_payments AS late_payment_proportion,
    coalesce(list_stddev_samp(payments), 0) AS delinquency_std_dev
FROM payment_history_decode
