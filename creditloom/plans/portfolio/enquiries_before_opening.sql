-- Each borrower's enquiries before the days on which they opened loans.
-- uses: read_accounts, read_enquiries
WITH openings AS (
    SELECT uid, opened AS open_date, count(*) AS accounts_opened
    FROM read_accounts
    WHERE uid IS NOT NULL AND opened IS NOT NULL
    GROUP BY uid, opened
)
SELECT openings.*, count(*) FILTER (open_date - asked <= 90) AS enquiries_90d,
    min(open_date - asked)::INTEGER AS days_since_last_enquiry
FROM openings LEFT JOIN read_enquiries ON read_enquiries.uid = openings.uid AND asked <= open_date
GROUP BY ALL
