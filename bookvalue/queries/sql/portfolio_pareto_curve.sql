WITH ranked AS (
    SELECT row_number() OVER best AS position, count(*) OVER () AS n,
        100 * sum(clv) OVER best / sum(clv) OVER () AS cum_value_pct
    FROM {_book} WHERE clv > 0 WINDOW best AS (ORDER BY clv DESC, customer_id)
)
SELECT position, 100 * position / n AS customer_pct, cum_value_pct,
    position IS NOT DISTINCT FROM max(if(5 * position <= n, position, NULL)) OVER () AS top20_point
FROM ranked WHERE (position - 1) % greatest(1, n // 100) = 0 OR position = n
