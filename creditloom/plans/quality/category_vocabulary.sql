-- The category lists with their feature names.
-- uses: category_rows
WITH named AS (
    SELECT column_name, category,
        IF(column_name = 'name_contract_type', 'NAME_CONTRACT_TYPE_', column_name || '_count_') AS prefix,
        replace(replace(translate(prefix || category, ',[]<>()"''', '_'), 'lambda', ''), ' ', '_') AS feature_name
    FROM category_rows
)
SELECT column_name, category,
    (row_number() OVER (PARTITION BY column_name ORDER BY category))::INTEGER AS category_position,
    feature_name, count(*) OVER (PARTITION BY lower(feature_name)) > 1 AS collides
FROM named
