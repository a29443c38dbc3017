-- Every different delivered account, with the reason if it is rejected.
-- uses: account_json_ingest
WITH accounts AS (SELECT * EXCLUDE (file_id) FROM account_json_ingest)
SELECT * FROM ({{judged_accounts}})
