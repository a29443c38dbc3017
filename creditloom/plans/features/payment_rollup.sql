-- How each applicant has paid so far.
-- uses: payment_history_features
SELECT uid,
    avg(recent_delinquency) AS recent_delinquency__mean,
    median(recent_delinquency) AS recent_delinquency__median,
    max(recent_delinquency)::BIGINT AS recent_delinquency__max,
    min(recent_delinquency)::BIGINT AS recent_delinquency__min,
    avg(max_delinquency) AS max_delinquency__mean,
    median(max_delinquency) AS max_delinquency__median,
    max(max_delinquency)::BIGINT AS max_delinquency__max,
    min(max_delinquency)::BIGINT AS max_delinquency__min,
    avg(avg_delinquency) AS avg_delinquency__mean,
    median(avg_delinquency) AS avg_delinquency__median,
    sum(late_payments)::BIGINT AS late_payments__sum,
    median(late_payments) AS late_payments__median,
    avg(late_payments) AS late_payments__mean,
    avg(consecutive_ontime_payments) AS consecutive_ontime_payments__mean,
    median(consecutive_ontime_payments) AS consecutive_ontime_payments__median,
    max(consecutive_ontime_payments)::BIGINT AS consecutive_ontime_payments__max,
    min(consecutive_ontime_payments)::BIGINT AS consecutive_ontime_payments__min,
    sum(total_payments)::BIGINT AS total_payments__sum,
    median(total_payments) AS total_payments__median,
    avg(total_payments) AS total_payments__mean,
    sum(zero_delinquency_months)::BIGINT AS zero_delinquency_months__sum,
    median(zero_delinquency_months) AS zero_delinquency_months__median,
    avg(zero_delinquency_months) AS zero_delinquency_months__mean,
    avg(late_payment_proportion) AS late_payment_proportion__mean,
    median(late_payment_proportion) AS late_payment_proportion__median,
    avg(delinquency_std_dev) AS delinquency_std_dev__mean,
    median(delinquency_std_dev) AS delinquency_std_dev__median
FROM payment_history_features
WHERE uid IS NOT NULL
GROUP BY uid
