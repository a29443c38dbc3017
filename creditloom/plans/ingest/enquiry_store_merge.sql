-- Every different stored or delivered enquiry, with when it was first delivered.
-- uses: distinct_enquiries, delivered_enquiries
SELECT uid, enquiry_type, enquiry_amt, enquiry_date,
    CASE WHEN count(received_at) = count(*) THEN min(received_at) END AS first_received_at
FROM (FROM distinct_enquiries UNION ALL BY NAME FROM delivered_enquiries)
GROUP BY uid, enquiry_type, enquiry_amt, enquiry_date
