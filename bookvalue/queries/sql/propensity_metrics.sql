WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY product ORDER BY score)
        + (count(*) OVER (PARTITION BY product, score) - 1) / 2 AS midrank
    FROM {_judged}
), quality AS (
    SELECT product, avg(label) AS base_rate, avg(pow(score - label, 2)) AS brier,
        (sum(midrank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
    FROM ranked GROUP BY product
)
SELECT product, target_col, round_even(100 * base_rate * 10, 0) / 10 AS base_rate_pct,
    round_even(auc * 1e3, 0) / 1e3 AS auc, round_even(brier * 1e4, 0) / 1e4 AS brier,
    lift AS top_decile_lift, cum_capture_pct AS top_decile_capture_pct
FROM {_products} LEFT JOIN quality USING (product) JOIN {propensity_decile_gains} USING (product)
WHERE decile = 1
