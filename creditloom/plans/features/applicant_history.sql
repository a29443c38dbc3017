-- The bureau features of everyone who has a history.
-- uses: enquiry_profile, account_profile
SELECT uid, coalesce(COLUMNS(* EXCLUDE (uid)), 0)
FROM (SELECT * FROM enquiry_profile LEFT JOIN account_profile USING (uid))
