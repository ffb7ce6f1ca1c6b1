SELECT customer_id, base_revenue, -ftp_cost AS waterfall_ftp, -allocated_cost AS waterfall_allocated,
    base_revenue - ftp_cost - allocated_cost AS net_operating_margin, m * s AS single_period_clv
FROM {_book}
