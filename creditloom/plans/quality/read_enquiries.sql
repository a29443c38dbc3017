-- The distinct enquiries with their date read.
-- uses: distinct_enquiries
SELECT *,
    CASE WHEN regexp_matches(enquiry_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND enquiry_date[:4] <> '0000'
        THEN try_strptime(enquiry_date[:10], '%Y-%m-%d')::DATE END AS asked,
    asked IS NULL AND coalesce(trim(enquiry_date, ' '), '') <> '' AS bad_date
FROM distinct_enquiries
