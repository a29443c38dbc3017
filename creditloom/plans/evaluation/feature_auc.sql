-- The ROC AUC of each feature alone, by the rank-sum formula.
-- uses: feature_names, matrix_cells
SELECT feature,
    (sum(place * target) - sum(target) * (sum(target) + 1) / 2) / nullif(sum(target) * sum(1 - target), 0) AS auc
FROM feature_names LEFT JOIN matrix_cells USING (feature)
GROUP BY feature
