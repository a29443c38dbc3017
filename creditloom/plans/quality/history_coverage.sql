-- How many people occur in each combination of the three tables.
WITH people AS (
    SELECT
        uid IN (SELECT uid FROM flags WHERE uid IS NOT NULL) AS has_application,
        uid IN (SELECT uid FROM accounts WHERE uid IS NOT NULL) AS has_accounts,
        uid IN (SELECT uid FROM enquiries WHERE uid IS NOT NULL) AS has_enquiries,
        uid IN (SELECT uid FROM flags WHERE uid IS NOT NULL AND target = 1) AS defaulted
    FROM (SELECT uid FROM flags UNION SELECT uid FROM accounts UNION SELECT uid FROM enquiries)
    WHERE uid IS NOT NULL
)
SELECT has_application, has_accounts, has_enquiries,
    count(*) AS uid_count, count(*) FILTER (defaulted) AS defaulted_count
FROM people
GROUP BY ALL
