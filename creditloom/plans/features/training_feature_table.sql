-- The feature table over the accounts that training keeps.
-- uses: clean_training_accounts
WITH accounts AS (FROM clean_training_accounts)
SELECT * FROM ({{feature_table}})
