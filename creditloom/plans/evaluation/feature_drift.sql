-- The population stability index of each feature between stored and delivered applications.
-- uses: feature_names, feature_table, scoring_feature_table
WITH both_sides AS (
    SELECT true AS is_stored, * EXCLUDE (uid, name_contract_type, target) FROM feature_table
    UNION ALL
    SELECT false, * EXCLUDE (uid, name_contract_type) FROM scoring_feature_table
), cells AS (
    SELECT is_stored, feature, round(cell, 6) AS x
    FROM both_sides UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (is_stored))))
), deciles AS (
    SELECT feature, list_distinct(list_transform(range(1, 10), lambda k: xs[(k * len(xs) + 9) // 10])) AS cuts
    FROM (SELECT feature, list(x ORDER BY x) FILTER (is_stored AND x IS NOT NULL) AS xs FROM cells GROUP BY feature)
), shares AS (
    SELECT feature, CASE WHEN x IS NULL THEN -1 ELSE len(list_filter(cuts, lambda cut: cut < x)) END AS bin,
        count(*) FILTER (is_stored) / (SELECT nullif(count(*), 0) FROM feature_table) AS s,
        count(*) FILTER (NOT is_stored) / (SELECT nullif(count(*), 0) FROM scoring_feature_table) AS d
    FROM cells JOIN deciles USING (feature)
    GROUP BY feature, bin
)
SELECT feature,
    sum((greatest(d, 0.0001) - greatest(s, 0.0001)) * ln(greatest(d, 0.0001) / greatest(s, 0.0001)))
        FILTER (s + d IS NOT NULL) AS psi,
    sum(s * (bin = -1)::INTEGER) AS stored_null_share,
    sum(d * (bin = -1)::INTEGER) AS delivered_null_share
FROM feature_names LEFT JOIN shares USING (feature)
GROUP BY feature
