-- How recently and when each applicant sought credit.
-- uses: enquiry_date_parts
SELECT uid,
    avg(days_since_enquiry) AS days_since_enquiry__mean,
    max(days_since_enquiry)::BIGINT AS days_since_enquiry__max,
    first(enquiry_month ORDER BY same_month DESC, enquiry_month)::BIGINT AS enquiry_month__,
    first(enquiry_quarter ORDER BY same_quarter DESC, enquiry_quarter)::BIGINT AS enquiry_quarter__,
    first(enquiry_year ORDER BY same_year DESC, enquiry_year)::BIGINT AS enquiry_year__,
    count(*) FILTER (enquiry_on_weekend) AS enquiry_on_weekend__sum
FROM (
    SELECT *,
        count(enquiry_month) OVER (PARTITION BY uid, enquiry_month) AS same_month,
        count(enquiry_quarter) OVER (PARTITION BY uid, enquiry_quarter) AS same_quarter,
        count(enquiry_year) OVER (PARTITION BY uid, enquiry_year) AS same_year
    FROM enquiry_date_parts
)
WHERE uid IS NOT NULL
GROUP BY uid
