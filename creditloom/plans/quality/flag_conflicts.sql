-- Applicants with several different applications.
SELECT uid, count(*) AS applications, count(DISTINCT name_contract_type) AS contract_types,
    count(DISTINCT target) FILTER (target IN (0, 1)) = 2 AS label_conflict
FROM (SELECT DISTINCT * FROM flags WHERE uid IS NOT NULL)
GROUP BY uid
HAVING count(*) > 1
