WITH book AS (
    SELECT view_id, customer_id, clv, churn_probability, if(isfinite(balance), balance, 0) AS balance,
        credit_tier, coalesce(tenure, 0) AS tenure, coalesce(products_number, 0) AS products_number,
        coalesce(active_member = 1, false) AS active
    FROM {_viewed_book}
), hits AS (
    SELECT 1 AS request, -churn_probability AS sort_key, * FROM book
    UNION ALL SELECT 2, tenure, * FROM book WHERE contains(lower(customer_id), 'ü')
    UNION ALL SELECT 3, -clv, * FROM book WHERE contains(customer_id, '20')
)
SELECT view_id, request,
    (row_number() OVER (PARTITION BY view_id, request ORDER BY sort_key, customer_id))::INTEGER AS position,
    * EXCLUDE (view_id, request, sort_key), count(*) OVER (PARTITION BY view_id, request) AS matches
FROM hits QUALIFY position <= 100
