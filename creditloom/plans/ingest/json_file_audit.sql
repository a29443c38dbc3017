-- A verdict on every JSON file.
-- uses: json_documents
SELECT source_table, file_id, status,
    len(list_sizes) AS inner_lists,
    len(list_filter(list_sizes, lambda size: size = 0)) AS empty_lists,
    len(records) AS records
FROM json_documents
