-- Each applicant's accounts from their newest report, or as stored if they have none.
-- uses: distinct_accounts, delivered_accounts
WITH reported AS (
    SELECT DISTINCT * EXCLUDE (data_set, received_at)
    FROM delivered_accounts
    WHERE uid IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY uid ORDER BY received_at DESC, file_id DESC) = 1
)
SELECT * FROM distinct_accounts ANTI JOIN reported USING (uid) WHERE uid IS NOT NULL
UNION ALL BY NAME
SELECT * FROM reported
