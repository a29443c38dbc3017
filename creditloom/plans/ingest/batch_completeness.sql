-- Which batches have all three inputs in usable form, and since when.
-- uses: csv_documents, json_documents
WITH files AS (
    SELECT batch_id, received_at, CASE WHEN status = 'ok' AND len(data_lines) > 0 THEN 'flag_files' END AS usable_as
    FROM csv_documents
    UNION ALL
    SELECT batch_id, received_at, CASE WHEN len(records) > 0 THEN source_table END FROM json_documents
)
SELECT batch_id, count(*) AS files_received,
    count(*) FILTER (usable_as = 'flag_files') AS usable_flag_files,
    count(*) FILTER (usable_as = 'account_files') AS usable_account_files,
    count(*) FILTER (usable_as = 'enquiry_files') AS usable_enquiry_files,
    count(DISTINCT usable_as) = 3 AS is_complete,
    CASE WHEN count(DISTINCT usable_as) = 3 THEN greatest(
        min(received_at) FILTER (usable_as = 'flag_files'),
        min(received_at) FILTER (usable_as = 'account_files'),
        min(received_at) FILTER (usable_as = 'enquiry_files')) END AS ready_at
FROM files
GROUP BY batch_id
