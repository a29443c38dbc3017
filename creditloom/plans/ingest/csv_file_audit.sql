-- A verdict on every application file.
-- uses: csv_documents
SELECT file_id, status, CASE WHEN status = 'ok' THEN len(data_lines) END AS records FROM csv_documents
