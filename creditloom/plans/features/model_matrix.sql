-- The labelled examples with their inputs as one list.
-- uses: training_feature_table
SELECT uid, name_contract_type, target,
    list_transform([*COLUMNS(* EXCLUDE (uid, name_contract_type, target))], lambda x: coalesce(x, 0)) AS features
FROM training_feature_table
WHERE uid IS NOT NULL AND target IN (0, 1)
