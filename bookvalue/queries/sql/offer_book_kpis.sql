SELECT count(*) AS customers, coalesce(sum(opportunity_value), 0) AS total_opportunity,
    avg(opportunity_value) AS avg_opportunity, median(opportunity_value) AS median_opportunity,
    sum(if(opportunity_rank <= n // 10, opportunity_value, 0)) / nullif(sum(opportunity_value), 0)
        AS top_decile_share
FROM (SELECT *, count(*) OVER () AS n FROM {_offers})
