-- The applications of the files delivered for scoring, without labels.
-- uses: delivered_applications
SELECT uid, name_contract_type FROM delivered_applications WHERE data_set = 'test'
