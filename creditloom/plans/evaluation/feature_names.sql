-- The name of every feature, even if there are no applications.
-- uses: feature_table
WITH blank AS (
    SELECT feature_table.* EXCLUDE (uid, name_contract_type, target) FROM (SELECT 1) LEFT JOIN feature_table ON false
)
SELECT feature FROM blank UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(*)))
