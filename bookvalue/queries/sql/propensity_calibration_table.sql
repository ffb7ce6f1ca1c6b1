WITH judged AS {_judged},
bins AS (
    SELECT product, least(9, floor(score * 10))::INTEGER AS bin, count(*) AS customers,
        avg(score) AS mean_score, avg(label) AS actual_rate
    FROM judged GROUP BY ALL
), overall AS (
    SELECT product, avg(score) AS overall_mean_score, avg(label) AS overall_rate FROM judged GROUP BY product
)
SELECT bins.*, coalesce(actual_rate >= lag(actual_rate) OVER (PARTITION BY product ORDER BY bin), true) AS rising,
    overall_mean_score, overall_rate
FROM bins JOIN overall USING (product)
