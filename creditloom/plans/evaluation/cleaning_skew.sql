-- The gap that cleaning the accounts makes to each feature.
-- uses: feature_names, feature_table, training_feature_table
WITH both_sides AS (
    SELECT false AS is_clean, * FROM feature_table
    UNION ALL
    SELECT true, * FROM training_feature_table
), pairs AS (
    SELECT feature, max(cell) FILTER (NOT is_clean) AS uncleaned, max(cell) FILTER (is_clean) AS cleaned
    FROM both_sides
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (is_clean, uid, name_contract_type, target))))
    GROUP BY uid, name_contract_type, target, feature
)
SELECT feature, count(uncleaned) AS compared, count(*) FILTER (abs(uncleaned - cleaned) > 0.000001) AS changed,
    avg(uncleaned) AS uncleaned_mean, avg(cleaned) AS cleaned_mean
FROM feature_names LEFT JOIN pairs USING (feature)
GROUP BY feature
