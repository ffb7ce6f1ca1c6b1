WITH contacts AS (
    SELECT DISTINCT *, date_trunc('month', timezone('UTC', contacted_at))::DATE AS month_start
    FROM campaign_contacts
), months AS (
    SELECT month_start, count(*) AS contacts, avg(if(y = 'yes', 1, 0)) AS term_deposit_rate,
        avg(if(housing = 'yes', 1, 0)) AS housing_loan_rate, avg(if(loan = 'yes', 1, 0)) AS personal_loan_rate,
        (SELECT avg(if(y = 'yes', 1, 0)) FROM contacts e WHERE e.month_start < c.month_start) AS earlier_rate
    FROM contacts c GROUP BY month_start
)
SELECT *, term_deposit_rate / nullif(earlier_rate, 0) AS drift_ratio FROM months
