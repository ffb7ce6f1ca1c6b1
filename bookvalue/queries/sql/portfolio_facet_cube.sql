WITH a AS (SELECT * REPLACE (unnest(list_distinct(['ALL', gender])) AS gender) FROM {_book}),
b AS (SELECT * REPLACE (unnest(list_distinct(['ALL', credit_tier])) AS credit_tier) FROM a),
c AS (SELECT * REPLACE (unnest(list_distinct(['ALL', product_segment])) AS product_segment) FROM b),
d AS (SELECT * REPLACE (unnest(list_distinct(['ALL', age_group])) AS age_group) FROM c),
e AS (SELECT * REPLACE (unnest(list_distinct(['ALL', tenure_group])) AS tenure_group) FROM d),
f AS (SELECT * REPLACE (unnest(list_distinct(['ALL', active_member::VARCHAR])) AS active_member) FROM e)
SELECT gender, credit_tier, product_segment, age_group, tenure_group, active_member,
    count(*) AS customers, sum(clv) AS total_clv, avg(clv) AS avg_clv,
    count(*) FILTER (predicted_value = 1) AS predicted_churn,
    count(*) FILTER (clv < 0) AS negative_accounts,
    sum(greatest(clv, 0) * churn_probability) AS value_at_risk
FROM f GROUP BY ALL
