-- The shapes of one run, given its three inputs, the accounts that it has kept and the rows that its model gets.
WITH widths AS (SELECT count(*) AS own FROM (DESCRIBE FROM flags))
FROM (
    VALUES
        ('flags_read', (SELECT count(*) FROM flags), (FROM widths)),
        ('accounts_read', (SELECT count(*) FROM accounts), 7),
        ('enquiries_read', (SELECT count(*) FROM enquiries), 4),
        ('flags_distinct', (SELECT count(*) FROM (SELECT DISTINCT * FROM flags)), (FROM widths)),
        ('accounts_distinct', (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)), 7),
        ('enquiries_distinct', (SELECT count(*) FROM (SELECT DISTINCT * FROM enquiries)), 4),
        ('accounts_kept', (SELECT count(*) FROM kept), 7),
        ('account_features', (SELECT count(DISTINCT uid) FROM kept WHERE credit_type IS NOT NULL), 66),
        ('enquiry_features', (SELECT count(DISTINCT uid) FROM enquiries WHERE enquiry_type IS NOT NULL), 30),
        ('history', (SELECT count(DISTINCT uid) FROM enquiries WHERE enquiry_type IS NOT NULL), 95),
        ('application_features', (SELECT count(*) FROM (SELECT DISTINCT * FROM flags)), (FROM widths) + 96),
        ('model_input', (SELECT count(*) FROM inputs), 96)
) AS steps (step, row_count, column_count)
