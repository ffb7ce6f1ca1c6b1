SELECT quadrant, count(*) AS customers, sum(clv) AS total_clv FROM {portfolio_quadrants} GROUP BY quadrant
