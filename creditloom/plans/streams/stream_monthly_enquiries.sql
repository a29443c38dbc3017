-- Credit demand per month and enquiry type once all enquiries have arrived.
-- uses: enquiry_date_parts
SELECT date_trunc('month', enquiry_date)::DATE AS month_start, enquiry_type, count(*) AS enquiry_count,
    count(*) FILTER (enquiry_on_weekend) AS weekend_count, coalesce(sum(enquiry_amt), 0) AS amount_total
FROM enquiry_date_parts
WHERE enquiry_type IS NOT NULL AND enquiry_date IS NOT NULL
GROUP BY ALL
