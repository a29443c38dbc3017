-- Each different enquiry once, with NaN and infinite amounts as null.
SELECT DISTINCT * REPLACE (CASE WHEN isfinite(enquiry_amt) THEN enquiry_amt + 0.0 END AS enquiry_amt) FROM enquiries
