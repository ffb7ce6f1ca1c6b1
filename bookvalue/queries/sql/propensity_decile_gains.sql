WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY score DESC, customer_id) AS place,
        count(*) OVER (PARTITION BY product) AS n
    FROM {_judged}
), deciles AS (
    SELECT d.product, decile, count(label) AS customers, count(*) FILTER (label = 1) AS positives
    FROM (SELECT product, unnest([1, 2, 3, 4, 5, 6, 7, 8, 9, 10]) AS decile FROM {_products}) d
    LEFT JOIN ranked r ON d.product = r.product
        AND place > round_even(n * (decile - 1) / 10, 0) AND place <= round_even(n * decile / 10, 0)
    GROUP BY ALL
), totals AS (
    SELECT *, positives / nullif(customers, 0) AS rate,
        sum(positives) OVER (PARTITION BY product ORDER BY decile) AS reached,
        nullif(sum(positives) OVER (PARTITION BY product), 0) AS buyers,
        sum(customers) OVER (PARTITION BY product) AS n
    FROM deciles
)
SELECT product, decile, 10 * decile AS pct_customers, customers, positives,
    round_even(100 * reached / buyers * 10, 0) / 10 AS cum_capture_pct,
    round_even(100 * rate * 10, 0) / 10 AS decile_response_rate,
    round_even(rate / (buyers / n) * 100, 0) / 100 AS lift
FROM totals
