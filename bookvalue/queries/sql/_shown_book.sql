-- The book with the margins that the dashboard shows.
SELECT *, coalesce(nullif(risk_adjusted_margin, 0), net * (1 - coalesce(pd_risk, 0))) AS margin
FROM (
    SELECT *, coalesce(base_revenue, 0) - coalesce(ftp_cost, 0) - coalesce(allocated_cost, 0) AS net
    FROM {_book}
)
