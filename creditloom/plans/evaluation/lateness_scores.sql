-- The labelled applications, scored by the applicant's share of late months.
-- uses: labelled_applications, payment_rollup
SELECT name_contract_type, target, coalesce(late_payments__sum / total_payments__sum, 0) AS score
FROM labelled_applications LEFT JOIN payment_rollup USING (uid)
