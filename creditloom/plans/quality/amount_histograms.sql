-- The amounts in 25 equal-width bins, on the raw and the log scale.
-- uses: amounts
WITH both_scales AS (
    SELECT * FROM amounts
    UNION ALL
    SELECT measure || '_log', ln(amount + 1) FROM amounts WHERE amount > -1
), ranges AS (
    SELECT measure, CASE WHEN min(amount) = max(amount) THEN 0.5 ELSE 0 END AS margin,
        min(amount) - margin AS low, max(amount) + margin AS high
    FROM both_scales
    GROUP BY measure
), bins AS (
    SELECT measure, bin::INTEGER AS bin,
        low + (bin - 1) * (high - low) / 25 AS bin_low, low + bin * (high - low) / 25 AS bin_high
    FROM (SELECT *, unnest(generate_series(1, 25)) AS bin FROM ranges)
)
SELECT bins.*, count(amount) AS value_count
FROM bins
LEFT JOIN both_scales ON both_scales.measure = bins.measure AND amount >= bin_low AND (amount < bin_high OR bin = 25)
GROUP BY ALL
