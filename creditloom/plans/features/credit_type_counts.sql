-- Each applicant's accounts per known credit type.
-- uses: distinct_accounts
SELECT uid,
    count(*) FILTER (credit_type = 'Another type of loan') AS credit_type_count_another_type_of_loan,
    count(*) FILTER (credit_type = 'Car loan') AS credit_type_count_car_loan,
    count(*) FILTER (credit_type = 'Cash loan (non-earmarked)') AS credit_type_count_cash_loan_non_earmarked,
    count(*) FILTER (credit_type = 'Consumer credit') AS credit_type_count_consumer_credit,
    count(*) FILTER (credit_type = 'Credit card') AS credit_type_count_credit_card,
    count(*) FILTER (credit_type = 'Interbank credit') AS credit_type_count_interbank_credit,
    count(*) FILTER (credit_type = 'Loan for business development') AS credit_type_count_loan_for_business_development,
    count(*) FILTER (credit_type = 'Loan for purchase of shares (margin lending)')
        AS credit_type_count_loan_for_purchase_of_shares_margin_lending,
    count(*) FILTER (credit_type = 'Loan for the purchase of equipment')
        AS credit_type_count_loan_for_the_purchase_of_equipment,
    count(*) FILTER (credit_type = 'Loan for working capital replenishment')
        AS credit_type_count_loan_for_working_capital_replenishment,
    count(*) FILTER (credit_type = 'Microloan') AS credit_type_count_microloan,
    count(*) FILTER (credit_type = 'Mortgage') AS credit_type_count_mortgage,
    count(*) FILTER (credit_type = 'Real estate loan') AS credit_type_count_real_estate_loan,
    count(*) FILTER (credit_type = 'Unknown type of loan') AS credit_type_count_unknown_type_of_loan
FROM distinct_accounts
WHERE uid IS NOT NULL AND credit_type IS NOT NULL
GROUP BY uid
