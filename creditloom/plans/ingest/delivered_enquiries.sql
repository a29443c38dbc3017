-- The enquiries of the accepted JSON files, with the file that they came in.
-- uses: json_records
SELECT * REPLACE (CASE WHEN isfinite(enquiry_amt) THEN enquiry_amt END AS enquiry_amt)
FROM (
    SELECT file_id, data_set, received_at,
        record ->> 'uid' AS uid,
        record ->> 'enquiry_type' AS enquiry_type,
        TRY_CAST(record ->> 'enquiry_amt' AS DOUBLE) AS enquiry_amt,
        record ->> 'enquiry_date' AS enquiry_date
    FROM json_records
    WHERE source_table = 'enquiry_files'
)
