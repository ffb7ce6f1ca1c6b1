SELECT customer_id, age::BIGINT * age AS age_sq, tenure::BIGINT * tenure AS tenure_sq,
    age::BIGINT * tenure AS age_tenure_interaction,
    if(isfinite(balance) AND isfinite(estimated_salary), balance / nullif(estimated_salary, 0), NULL)
        AS balance_salary_ratio,
    if(isfinite(balance), (balance = 0)::INTEGER, NULL) AS has_zero_balance,
    CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 40 THEN '31-40'
        WHEN age BETWEEN 41 AND 50 THEN '41-50' WHEN age BETWEEN 51 AND 60 THEN '51-60'
        WHEN age BETWEEN 61 AND 120 THEN '60+' END AS age_group,
    CASE WHEN tenure BETWEEN 0 AND 2 THEN '0-2' WHEN tenure BETWEEN 3 AND 4 THEN '3-4'
        WHEN tenure = 5 THEN '5' WHEN tenure BETWEEN 6 AND 10 THEN '6-10' END AS tenure_group,
    CASE WHEN credit_score BETWEEN 1 AND 579 THEN 'Poor' WHEN credit_score BETWEEN 580 AND 669 THEN 'Fair'
        WHEN credit_score BETWEEN 670 AND 739 THEN 'Good'
        WHEN credit_score BETWEEN 740 AND 799 THEN 'Very good'
        WHEN credit_score BETWEEN 800 AND 850 THEN 'Excellent' END AS credit_tier,
    CASE WHEN products_number = 1 THEN 'Single' WHEN products_number = 2 THEN 'Dual'
        WHEN products_number >= 3 THEN 'Multi' END AS product_segment
FROM churn_accounts
