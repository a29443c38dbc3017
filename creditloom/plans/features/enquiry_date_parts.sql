-- Recency and calendar features per enquiry.
-- uses: read_enquiries
SELECT uid, enquiry_type, enquiry_amt, asked AS enquiry_date,
    (DATE '2021-01-01' - asked)::INTEGER AS days_since_enquiry,
    month(asked)::INTEGER AS enquiry_month,
    quarter(asked)::INTEGER AS enquiry_quarter,
    year(asked)::INTEGER AS enquiry_year,
    coalesce(isodow(asked) > 5, false) AS enquiry_on_weekend
FROM read_enquiries
WHERE NOT bad_date AND (asked IS NULL OR asked <= DATE '2021-01-01')
