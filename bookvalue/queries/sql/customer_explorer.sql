WITH book AS (
    SELECT customer_id, clv,
        CASE WHEN clv >= 2000 THEN 'premium' WHEN clv >= 0 THEN 'positive' ELSE 'negative' END AS value_class,
        churn_probability, churn_probability >= 0.5 AS churn_high,
        if(isfinite(balance), balance, 0) AS balance, credit_tier
    FROM {_book}
), pages AS (
    SELECT 1 AS request, row_number() OVER (ORDER BY clv DESC, customer_id) AS position, *
    FROM book WHERE contains(lower(customer_id), 'mig_')
    UNION ALL
    SELECT 2, row_number() OVER (ORDER BY credit_tier COLLATE en NULLS LAST, customer_id), *
    FROM book WHERE contains(customer_id, '17')
    UNION ALL
    SELECT 3, row_number() OVER (ORDER BY balance, customer_id), * FROM book
)
SELECT * REPLACE (position::INTEGER AS position), count(*) OVER (PARTITION BY request) AS matches
FROM pages QUALIFY position <= 100
