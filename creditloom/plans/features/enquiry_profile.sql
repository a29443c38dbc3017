-- All enquiry features of each person who sought credit.
-- uses: enquiry_type_counts, enquiry_amount_rollup
SELECT * FROM enquiry_type_counts
LEFT JOIN (SELECT uid, COLUMNS('(enquiry_amt__.*)') AS '\1_x' FROM enquiry_amount_rollup) USING (uid)
LEFT JOIN enquiry_amount_rollup USING (uid)
