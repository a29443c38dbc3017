-- What survives each cleaning rule.
-- uses: clean_training_accounts, account_quarantine, dated_accounts
WITH readable AS (
    SELECT * FROM clean_training_accounts EXCEPT SELECT * EXCLUDE (reason) FROM account_quarantine
), dated AS (
    SELECT * FROM readable
    INTERSECT
    SELECT uid, credit_type, loan_amount, amount_overdue, open_date, closed_date, payment_hist_string
    FROM dated_accounts
), survivors AS (
    SELECT 1 AS stage_number, * FROM finite_accounts
    UNION ALL SELECT 2, * FROM distinct_accounts
    UNION ALL SELECT 3, * FROM accounts_within_fences
    UNION ALL SELECT 4, * FROM clean_training_accounts
    UNION ALL SELECT 5, * FROM readable
    UNION ALL SELECT 6, * FROM dated
), stages (stage_number, stage) AS (
    VALUES (1, 'raw'), (2, 'distinct'), (3, 'within_fences'), (4, 'consistent'), (5, 'readable'), (6, 'dated')
)
SELECT stage_number, stage, count(survivors.stage_number) AS row_count, count(DISTINCT uid) AS borrowers,
    coalesce(sum(loan_amount), 0) AS loan_total
FROM stages LEFT JOIN survivors USING (stage_number)
GROUP BY ALL
