-- The feature table of the files delivered for scoring.
-- uses: applications_to_score, accounts_to_score, enquiries_to_score
WITH flags AS (FROM applications_to_score), accounts AS (FROM accounts_to_score), enquiries AS (FROM enquiries_to_score)
SELECT * FROM ({{feature_table}})
