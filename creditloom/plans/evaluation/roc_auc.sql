-- The area under the ROC curve by the rank-sum formula, overall and per product.
-- uses: lateness_scores
WITH ranked AS (
    SELECT segment, target,
        rank() OVER (PARTITION BY segment ORDER BY score)
            + (count(*) OVER (PARTITION BY segment, score) - 1) / 2 AS place
    FROM (VALUES ('all'), ('Cash loans'), ('Revolving loans')) AS segments (segment)
    LEFT JOIN lateness_scores ON segment IN ('all', name_contract_type)
)
SELECT segment, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
    (sum(place * target) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY segment
