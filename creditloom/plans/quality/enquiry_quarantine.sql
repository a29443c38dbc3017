-- The enquiries whose date lies in the future or cannot be read.
-- uses: read_enquiries
SELECT uid, enquiry_type, enquiry_amt, enquiry_date,
    CASE WHEN bad_date THEN 'bad_date' ELSE 'future_date' END AS reason,
    (asked - DATE '2021-01-01')::INTEGER AS days_ahead
FROM read_enquiries
WHERE bad_date OR asked > DATE '2021-01-01'
