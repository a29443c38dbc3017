-- Each input column with its table's shape, its nulls, its cardinality and its kind.
-- uses: distinct_accounts, distinct_enquiries
WITH cells AS (
    SELECT 'flags' AS table_name, (SELECT count(*) FROM flags) AS raw_rows, 3 AS column_count, *
    FROM (SELECT DISTINCT true AS is_row, COLUMNS(*)::VARCHAR FROM flags UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'accounts', (SELECT count(*) FROM accounts), 7, *
    FROM (SELECT true AS is_row, COLUMNS(*)::VARCHAR FROM distinct_accounts UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'enquiries', (SELECT count(*) FROM enquiries), 4, *
    FROM (SELECT true AS is_row, COLUMNS(*)::VARCHAR FROM distinct_enquiries UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
)
SELECT table_name, column_name, raw_rows, count(*) FILTER (is_row) AS distinct_rows, column_count,
    distinct_rows - count(cell) AS null_count,
    count(DISTINCT cell) + least(null_count, 1) AS distinct_values,
    CASE
        WHEN column_name NOT IN ('target', 'loan_amount', 'amount_overdue', 'enquiry_amt') THEN 'categorical'
        WHEN distinct_values < 25 THEN 'discrete'
        ELSE 'continuous' END AS kind
FROM cells
GROUP BY table_name, column_name, raw_rows, column_count
