-- The share of nulls in each column that has more than one.
-- uses: profiling_job
SELECT table_name, column_name, null_count, round_even(null_count * 10000 / distinct_rows, 0) / 10000 AS null_fraction
FROM profiling_job
WHERE null_count > 1
