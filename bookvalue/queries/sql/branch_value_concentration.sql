WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY clv DESC)
        <= count(*) OVER (PARTITION BY branch_id) // 10 AS in_best_tenth
    FROM {_book} WHERE branch_id IS NOT NULL
)
SELECT branch_id, branch_name, count(*) AS customers, sum(clv) AS total_clv, median(clv) AS median_clv,
    sum(greatest(clv, 0) * churn_probability) AS value_at_risk,
    coalesce(sum(greatest(clv, 0)) FILTER (in_best_tenth) / nullif(sum(greatest(clv, 0)), 0), 0)
        AS top_decile_share
FROM ranked LEFT JOIN branches USING (branch_id) GROUP BY branch_id, branch_name
