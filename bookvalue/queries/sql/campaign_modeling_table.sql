SELECT contact_id, 'C' || (99999 + row_number() OVER (ORDER BY contacted_at, contact_id)) AS customer_id,
    age, job, marital, education, credit_default, balance, contact, contact_day, contact_month,
    campaign, pdays, previous, poutcome, if(y = 'yes', 1, 0) AS term_deposit,
    if(housing = 'yes', 1, 0) AS housing_loan, if(loan = 'yes', 1, 0) AS personal_loan
FROM (SELECT DISTINCT * FROM campaign_contacts)
