WITH ranked AS (
    SELECT row_number() OVER (ORDER BY customer_id) - 1 AS position, customer_id, churn_probability, clv
    FROM {_book}
), draws AS (SELECT unnest(range(2000)) AS i, (SELECT count(*) FROM ranked) AS n)
SELECT * FROM ranked WHERE position IN (SELECT if(n <= 2000, i, floor(i * (n / 2000))) FROM draws)
