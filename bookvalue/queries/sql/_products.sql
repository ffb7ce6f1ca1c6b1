SELECT * FROM (VALUES
    (1, 'term_deposit', 'Term Deposit', 'y'),
    (2, 'housing_loan', 'Housing Loan', 'housing'),
    (3, 'personal_loan', 'Personal Loan', 'loan')
) products (position, product, title, target_col)
