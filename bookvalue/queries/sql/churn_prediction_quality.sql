WITH known AS (SELECT * FROM {_book} WHERE churn IN (0, 1)),
scoped AS (
    SELECT 'book' AS scope, 'ALL' AS segment, churn, predicted_value, churn_probability AS score FROM known
    UNION ALL
    SELECT 'product_segment', product_segment, churn, predicted_value, churn_probability
    FROM known WHERE product_segment IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY scope, segment ORDER BY score)
        + (count(*) OVER (PARTITION BY scope, segment, score) - 1) / 2 AS midrank
    FROM scoped
    UNION ALL BY NAME
    SELECT 'book' AS scope, 'ALL' AS segment
)
SELECT scope, segment,
    count(*) FILTER (predicted_value = 1 AND churn = 1) AS true_churn,
    count(*) FILTER (predicted_value = 1 AND churn = 0) AS false_churn,
    count(*) FILTER (predicted_value = 0 AND churn = 1) AS missed_churn,
    count(*) FILTER (predicted_value = 0 AND churn = 0) AS true_stay,
    (sum(midrank * churn) - sum(churn) * (sum(churn) + 1) / 2) / nullif(sum(churn) * sum(1 - churn), 0) AS auc,
    avg(pow(score - churn, 2)) AS brier
FROM ranked GROUP BY scope, segment
