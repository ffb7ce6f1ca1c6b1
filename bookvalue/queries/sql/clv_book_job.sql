SELECT customer_id, base_revenue, ftp_cost, allocated_cost, pd_risk, survival_probability,
    churn_probability, risk_adjusted_margin, risk_adjusted_clv
FROM {_book}
