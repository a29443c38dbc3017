-- The shape of every table that a training run and a scoring run pass through.
-- uses: delivered_applications, delivered_accounts, delivered_enquiries
-- uses: applications_to_score, accounts_to_score, enquiries_to_score
SELECT 'train' AS data_set, * FROM (
    WITH flags AS (SELECT uid, name_contract_type, target FROM delivered_applications WHERE data_set = 'train'),
        accounts AS (SELECT * EXCLUDE (file_id, data_set, received_at) FROM delivered_accounts WHERE data_set = 'train'),
        enquiries AS (SELECT * EXCLUDE (file_id, data_set, received_at) FROM delivered_enquiries WHERE data_set = 'train'),
        kept AS ({{clean_training_accounts}}),
        inputs AS (SELECT DISTINCT * FROM flags WHERE uid IS NOT NULL AND target IN (0, 1))
    FROM ({{step_shapes}})
)
UNION ALL
SELECT 'test', * FROM (
    WITH flags AS (FROM applications_to_score),
        accounts AS (FROM accounts_to_score),
        enquiries AS (FROM enquiries_to_score),
        kept AS (SELECT DISTINCT * FROM accounts),
        inputs AS (SELECT DISTINCT * FROM flags)
    FROM ({{step_shapes}})
)
