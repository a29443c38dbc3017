-- Every input of every labelled example, with its mean rank at six decimals.
-- uses: training_feature_table
WITH examples AS (
    SELECT row_number() OVER () AS example, * EXCLUDE (uid, name_contract_type)
    FROM training_feature_table
    WHERE uid IS NOT NULL AND target IN (0, 1)
), cells AS (
    SELECT example, target, feature, coalesce(cell, 0) AS x, round(x, 6) AS rounded
    FROM examples UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (example, target))))
)
SELECT example, target, feature, x,
    rank() OVER (PARTITION BY feature ORDER BY rounded)
        + (count(*) OVER (PARTITION BY feature, rounded) - 1) / 2 AS place
FROM cells
