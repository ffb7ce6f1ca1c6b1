SELECT view_id, (row_number() OVER (PARTITION BY view_id ORDER BY clv DESC, customer_id))::INTEGER AS priority,
    customer_id, clv, churn_probability, credit_tier, products_number, active_member
FROM {_viewed_book} WHERE churn_probability >= 0.5 QUALIFY priority <= 10
