-- The distinct records per categorical column and category, labels aside.
-- uses: distinct_accounts, distinct_enquiries
SELECT column_name, category, count(*) AS records
FROM (
    SELECT 'name_contract_type' AS column_name, name_contract_type AS category
    FROM (SELECT DISTINCT uid, name_contract_type FROM flags)
    UNION ALL
    SELECT 'credit_type', credit_type FROM distinct_accounts
    UNION ALL
    SELECT 'enquiry_type', enquiry_type FROM distinct_enquiries
)
WHERE category IS NOT NULL
GROUP BY ALL
