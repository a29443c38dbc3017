-- Each feature's default rate and weight of evidence per decile of the repaid applications.
-- uses: training_feature_table
WITH examples AS (
    SELECT * EXCLUDE (uid, name_contract_type) FROM training_feature_table WHERE uid IS NOT NULL AND target IN (0, 1)
), cells AS (
    SELECT target, feature, round(cell, 6) AS x
    FROM examples UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (target))))
), deciles AS (
    SELECT feature, list_transform(range(1, 10), lambda k: xs[(k * len(xs) + 9) // 10]) AS cuts
    FROM (SELECT feature, list(x ORDER BY x) FILTER (target = 0 AND x IS NOT NULL) AS xs FROM cells GROUP BY feature)
), bins AS (
    SELECT feature, (CASE WHEN x IS NULL THEN -1 ELSE len(list_filter(cuts, lambda cut: cut < x)) END)::INTEGER AS bin,
        min(x) AS lowest, max(x) AS highest,
        count(*) FILTER (target = 0) AS repaid, count(*) FILTER (target = 1) AS defaulted, avg(target) AS default_rate,
        greatest(count(*) FILTER (target = 0) / (SELECT sum(1 - target) FROM examples), 0.0001) AS good,
        greatest(count(*) FILTER (target = 1) / (SELECT sum(target) FROM examples), 0.0001) AS bad
    FROM cells JOIN deciles USING (feature)
    GROUP BY feature, bin
)
SELECT * EXCLUDE (good, bad), ln(good / bad) AS weight_of_evidence,
    sum((good - bad) * ln(good / bad)) OVER (PARTITION BY feature) AS information_value
FROM bins
