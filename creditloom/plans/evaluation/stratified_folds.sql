-- Each class shuffled by a hash and dealt into five folds.
-- uses: labelled_applications
SELECT *, ((row_number() OVER shuffled - 1) % 5)::INTEGER AS fold
FROM labelled_applications
WINDOW shuffled AS (PARTITION BY target ORDER BY md5(concat_ws(':', '42', uid, name_contract_type)), uid)
