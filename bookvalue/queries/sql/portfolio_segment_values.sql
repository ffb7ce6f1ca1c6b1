WITH book AS {_book}
SELECT dimension, coalesce(label, '(missing)') AS segment, count(*) AS customers,
    count(*) / (SELECT count(*) FROM book) AS customer_share,
    avg(clv) AS avg_clv, abs(avg(clv)) AS mix_weight
FROM book UNPIVOT INCLUDE NULLS (label FOR dimension IN (age_group, tenure_group, credit_tier, product_segment))
GROUP BY 1, 2
