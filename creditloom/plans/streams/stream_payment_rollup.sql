-- The delinquency summary of each borrower once all accounts have arrived.
-- uses: payment_rollup
SELECT uid, account_count, recent_delinquency__max, max_delinquency__max, late_payments__sum, total_payments__sum,
    consecutive_ontime_payments__min, late_payment_proportion__mean
FROM payment_rollup
JOIN (SELECT uid, count(*) AS account_count FROM payment_history_features GROUP BY uid) USING (uid)
