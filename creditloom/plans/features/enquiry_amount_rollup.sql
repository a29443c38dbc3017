-- The amounts that each applicant has asked for.
-- uses: distinct_enquiries
SELECT uid,
    coalesce(sum(enquiry_amt), 0) AS enquiry_amt__sum,
    median(enquiry_amt) AS enquiry_amt__median,
    avg(enquiry_amt) AS enquiry_amt__mean,
    max(enquiry_amt) AS enquiry_amt__max,
    min(enquiry_amt) AS enquiry_amt__min,
    count(enquiry_amt) AS enquiry_amt__count
FROM distinct_enquiries
WHERE uid IS NOT NULL
GROUP BY uid
