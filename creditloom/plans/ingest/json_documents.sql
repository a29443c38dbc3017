-- Every JSON file with its verdict and, if accepted, its inner lists.
WITH files AS (
    SELECT 'account_files' AS source_table, * FROM account_files
    UNION ALL
    SELECT 'enquiry_files', * FROM enquiry_files
), parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM files
), judged AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'unreadable'
        WHEN document IS NULL THEN 'malformed'
        WHEN json_type(document) = 'ARRAY'
            AND list_has_all(['ARRAY'], json_type(document, '$[*]'))
            AND list_has_all(['OBJECT'], json_type(document, '$[*][*]')) THEN 'ok'
        ELSE 'wrong_shape' END AS status
    FROM parsed
)
SELECT source_table, file_id, batch_id, data_set, received_at, status,
    CASE WHEN status = 'ok' THEN json_array_length(document, '$[*]') END AS list_sizes,
    CASE WHEN status = 'ok' THEN json_extract(document, '$[*][*]') END AS records
FROM judged
