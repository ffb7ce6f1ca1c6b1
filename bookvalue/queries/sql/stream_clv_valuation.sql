SELECT update_id, customer_id, timezone('UTC', scored_at) AS scored_at, churn_probability,
    risk_adjusted_margin, risk_adjusted_clv
FROM {_versions} WHERE update_id IS NOT NULL AND NOT is_closed
