-- Every record of the accepted JSON files.
-- uses: json_documents
SELECT source_table, file_id, data_set, received_at, unnest(records) AS record FROM json_documents
