WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY branch_id, product ORDER BY score)
        + (count(*) OVER (PARTITION BY branch_id, product, score) - 1) / 2 AS midrank
    FROM {_judged} WHERE branch_id IS NOT NULL
)
SELECT branch_id, product, count(*) AS customers, count(*) FILTER (label = 1) AS positives,
    (sum(midrank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc,
    avg(pow(score - label, 2)) AS brier
FROM ranked GROUP BY branch_id, product
