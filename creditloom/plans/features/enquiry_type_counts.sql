-- Each applicant's enquiries per known enquiry type.
-- uses: distinct_enquiries
SELECT uid,
    count(*) FILTER (enquiry_type = 'Another type of loan') AS enquiry_type_count_another_type_of_loan,
    count(*) FILTER (enquiry_type = 'Car loan') AS enquiry_type_count_car_loan,
    count(*) FILTER (enquiry_type = 'Cash loan (non-earmarked)') AS enquiry_type_count_cash_loan_non_earmarked,
    count(*) FILTER (enquiry_type = 'Cash loans') AS enquiry_type_count_cash_loans,
    count(*) FILTER (enquiry_type = 'Consumer credit') AS enquiry_type_count_consumer_credit,
    count(*) FILTER (enquiry_type = 'Credit card') AS enquiry_type_count_credit_card,
    count(*) FILTER (enquiry_type = 'Interbank credit') AS enquiry_type_count_interbank_credit,
    count(*) FILTER (enquiry_type = 'Loan for business development')
        AS enquiry_type_count_loan_for_business_development,
    count(*) FILTER (enquiry_type = 'Loan for purchase of shares (margin lending)')
        AS enquiry_type_count_loan_for_purchase_of_shares_margin_lending,
    count(*) FILTER (enquiry_type = 'Loan for the purchase of equipment')
        AS enquiry_type_count_loan_for_the_purchase_of_equipment,
    count(*) FILTER (enquiry_type = 'Loan for working capital replenishment')
        AS enquiry_type_count_loan_for_working_capital_replenishment,
    count(*) FILTER (enquiry_type = 'Microloan') AS enquiry_type_count_microloan,
    count(*) FILTER (enquiry_type = 'Mobile operator loan') AS enquiry_type_count_mobile_operator_loan,
    count(*) FILTER (enquiry_type = 'Mortgage') AS enquiry_type_count_mortgage,
    count(*) FILTER (enquiry_type = 'Real estate loan') AS enquiry_type_count_real_estate_loan,
    count(*) FILTER (enquiry_type = 'Revolving loans') AS enquiry_type_count_revolving_loans,
    count(*) FILTER (enquiry_type = 'Unknown type of loan') AS enquiry_type_count_unknown_type_of_loan
FROM distinct_enquiries
WHERE uid IS NOT NULL AND enquiry_type IS NOT NULL
GROUP BY uid
