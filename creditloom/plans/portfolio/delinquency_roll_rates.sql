-- How loans move between stages of lateness from one month to the next.
-- uses: read_accounts
WITH staged AS (
    SELECT credit_type, list_transform(months, lambda days: least(4, greatest(0, ceil(days / 30)))::INTEGER) AS stages
    FROM read_accounts
    WHERE credit_type IS NOT NULL AND len(months) > 1
)
SELECT credit_type, from_stage, to_stage, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY credit_type, from_stage) AS roll_rate
FROM (SELECT credit_type, unnest(stages[:-2]) AS from_stage, unnest(stages[2:]) AS to_stage FROM staged)
GROUP BY credit_type, from_stage, to_stage
