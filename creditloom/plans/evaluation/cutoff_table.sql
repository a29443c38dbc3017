-- The full ROC curve.
-- uses: lateness_scores
SELECT DISTINCT dense_rank() OVER falling AS cutoff_rank, score AS cutoff,
    (sum(target) OVER falling)::BIGINT AS true_positives,
    (sum(1 - target) OVER falling)::BIGINT AS false_positives,
    true_positives / nullif(sum(target) OVER (), 0) AS true_positive_rate,
    false_positives / nullif(sum(1 - target) OVER (), 0) AS false_positive_rate
FROM lateness_scores
WINDOW falling AS (ORDER BY score DESC)
