-- Every applicant's current bureau features as one list, and whether the stored records gave them none.
-- uses: current_history
SELECT uid, [*COLUMNS(* EXCLUDE (uid))]::DOUBLE[] AS features,
    uid NOT IN (SELECT uid FROM enquiries WHERE uid IS NOT NULL AND enquiry_type IS NOT NULL) AS is_new
FROM current_history
