-- One row per delivered application.
-- uses: delivered_applications
SELECT * EXCLUDE (data_set) FROM delivered_applications
