-- How many records and files have or lack each field.
-- uses: json_records
WITH expected_fields AS (
    SELECT 'account_files' AS source_table, unnest([
        'uid', 'credit_type', 'loan_amount', 'amount_overdue', 'open_date', 'closed_date', 'payment_hist_string'
    ]) AS field
    UNION ALL
    SELECT 'enquiry_files', unnest(['uid', 'enquiry_type', 'enquiry_amt', 'enquiry_date'])
), totals AS (
    SELECT source_table, count(*) AS records, count(DISTINCT file_id) AS files FROM json_records GROUP BY ALL
), seen AS (
    SELECT source_table, field, count(*) AS records, count(DISTINCT file_id) AS files
    FROM (SELECT source_table, file_id, unnest(list_distinct(json_keys(record))) AS field FROM json_records)
    GROUP BY ALL
)
SELECT source_table, field, expected_fields.field IS NOT NULL AS expected,
    coalesce(seen.records, 0) AS records_with,
    coalesce(totals.records, 0) - records_with AS records_without,
    coalesce(seen.files, 0) AS files_with,
    coalesce(totals.files, 0) - files_with AS files_without
FROM seen
FULL JOIN expected_fields USING (source_table, field)
LEFT JOIN totals USING (source_table)
