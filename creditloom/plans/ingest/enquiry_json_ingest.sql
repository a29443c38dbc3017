-- One row per delivered credit enquiry.
-- uses: delivered_enquiries
SELECT * EXCLUDE (data_set, received_at) FROM delivered_enquiries
