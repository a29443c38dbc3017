-- The categories of the files to be scored, against those of the stored records.
-- uses: category_rows, applications_to_score, accounts_to_score, enquiries_to_score
WITH delivered AS (
    WITH flags AS (FROM applications_to_score),
        accounts AS (FROM accounts_to_score),
        enquiries AS (FROM enquiries_to_score)
    SELECT * FROM ({{category_rows}})
)
SELECT column_name, category,
    CASE
        WHEN delivered.records IS NULL THEN 'absent'
        WHEN trained.records IS NULL THEN 'unseen'
        ELSE 'matched' END AS status,
    coalesce(delivered.records, 0) AS delivered_rows
FROM category_rows AS trained FULL JOIN delivered USING (column_name, category)
