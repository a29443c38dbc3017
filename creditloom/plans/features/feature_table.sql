-- Every distinct application with its 96 features.
-- uses: applicant_history
SELECT * FROM (
    SELECT DISTINCT *,
        (name_contract_type IS NOT DISTINCT FROM 'Cash loans')::INTEGER AS name_contract_type_cash_loans,
        (name_contract_type IS NOT DISTINCT FROM 'Revolving loans')::INTEGER AS name_contract_type_revolving_loans
    FROM flags
)
LEFT JOIN applicant_history USING (uid)
