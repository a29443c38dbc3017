-- The enquiries of the files delivered for scoring.
-- uses: delivered_enquiries
SELECT * EXCLUDE (file_id, data_set, received_at) FROM delivered_enquiries WHERE data_set = 'test'
