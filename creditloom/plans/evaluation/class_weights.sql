-- Both class weightings of the labelled applications.
-- uses: labelled_applications
SELECT *, count(*) OVER (PARTITION BY target) AS class_count,
    count(*) OVER () / (2 * class_count) AS balanced_weight,
    CASE target WHEN 0 THEN 1 ELSE (count(*) OVER () - class_count) / class_count END AS ratio_weight
FROM labelled_applications
