-- The accounts of the accepted JSON files, with the file that they came in.
-- uses: json_records
SELECT * REPLACE (
    CASE WHEN isfinite(loan_amount) THEN loan_amount END AS loan_amount,
    CASE WHEN isfinite(amount_overdue) THEN amount_overdue END AS amount_overdue)
FROM (
    SELECT file_id, data_set, received_at,
        record ->> 'uid' AS uid,
        record ->> 'credit_type' AS credit_type,
        TRY_CAST(record ->> 'loan_amount' AS DOUBLE) AS loan_amount,
        TRY_CAST(record ->> 'amount_overdue' AS DOUBLE) AS amount_overdue,
        record ->> 'open_date' AS open_date,
        record ->> 'closed_date' AS closed_date,
        record ->> 'payment_hist_string' AS payment_hist_string
    FROM json_records
    WHERE source_table = 'account_files'
)
