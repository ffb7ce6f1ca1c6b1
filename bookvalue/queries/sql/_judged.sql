-- Scored customers once per product, with its score and its 0/1 outcome.
SELECT customer_id, branch_id, contacted_at,
    unnest(['term_deposit', 'housing_loan', 'personal_loan']) AS product,
    unnest([propensity_term_deposit, propensity_housing_loan, propensity_personal_loan]) AS score,
    unnest([if(y = 'yes', 1, 0), if(housing = 'yes', 1, 0), if(loan = 'yes', 1, 0)]) AS label
FROM propensity_scores
