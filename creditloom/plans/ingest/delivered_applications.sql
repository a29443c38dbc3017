-- The applications of the accepted CSV files, with the file that they came in.
-- uses: csv_documents
SELECT file_id, data_set,
    nullif(fields[list_position(header, 'uid')], '') AS uid,
    nullif(fields[list_position(header, 'NAME_CONTRACT_TYPE')], '') AS name_contract_type,
    TRY_CAST(regexp_extract(fields[list_position(header, 'TARGET')], '^-?[0-9]+$') AS INTEGER) AS target
FROM (SELECT file_id, data_set, header, unnest(data_lines) AS fields FROM csv_documents WHERE status = 'ok')
