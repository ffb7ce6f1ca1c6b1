SELECT *, if(clv >= avg_clv,
    if(churn_probability >= avg_churn_probability, 'Intervene Now', 'Protect & Grow'),
    if(churn_probability >= avg_churn_probability, 'Deprioritise', 'Monitor')) AS quadrant
FROM (
    SELECT customer_id, clv, churn_probability, avg(clv) OVER () AS avg_clv,
        avg(churn_probability) OVER () AS avg_churn_probability
    FROM {_book}
)
