-- The accounts of the files delivered for scoring.
-- uses: delivered_accounts
SELECT * EXCLUDE (file_id, data_set, received_at) FROM delivered_accounts WHERE data_set = 'test'
