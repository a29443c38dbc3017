-- One row per delivered loan account.
-- uses: delivered_accounts
SELECT * EXCLUDE (data_set, received_at) FROM delivered_accounts
