-- The bureau features of the records that are current after all deliveries.
-- uses: latest_report_upsert, enquiry_store_merge
WITH accounts AS (SELECT * EXCLUDE (file_id) FROM latest_report_upsert),
    enquiries AS (SELECT * EXCLUDE (first_received_at) FROM enquiry_store_merge)
SELECT * FROM ({{applicant_history}})
