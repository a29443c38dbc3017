-- Exact quartiles, whiskers and outlier counts of the amounts.
-- uses: amounts
WITH quartiles AS (
    SELECT measure, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
        quantile_cont(amount, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM amounts
    GROUP BY measure
)
SELECT measure, count(*) AS value_count, q1, median, q3,
    min(amount) FILTER (amount >= low) AS whisker_low, max(amount) FILTER (amount <= high) AS whisker_high,
    count(*) FILTER (amount < low) AS outliers_low, count(*) FILTER (amount > high) AS outliers_high
FROM amounts JOIN quartiles USING (measure)
GROUP BY ALL
