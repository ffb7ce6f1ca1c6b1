WITH figures AS (
    SELECT unnest(['risk_adjusted_clv', 'health_score']) AS metric,
        unnest([clv, if(isfinite(health_score), health_score, 0)]) AS x
    FROM {_book}
), scales AS (
    SELECT metric, min(x) AS low, if(min(x) = max(x), 1, (max(x) - min(x)) / 8) AS width
    FROM figures GROUP BY metric
), bins AS (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6, 7]) AS bin FROM scales)
SELECT bins.metric, bin, low + bin * width AS lower_edge, low + bin * width + width AS upper_edge,
    count(x) AS customers
FROM bins LEFT JOIN figures ON bins.metric = figures.metric AND bin = least(7, floor((x - low) / width))
GROUP BY ALL
