SELECT *, coalesce(100 * positive_value / nullif(sum(positive_value) OVER (), 0), 0) AS value_share_pct
FROM (
    SELECT tier, position, count(customer_id) AS customers, sum(greatest(clv, 0)) AS positive_value
    FROM {_tiers} LEFT JOIN {_book} ON clv >= low AND clv < high GROUP BY ALL
)
