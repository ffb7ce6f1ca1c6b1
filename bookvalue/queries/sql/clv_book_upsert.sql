SELECT customer_id,
    CASE WHEN update_id IS NULL THEN 'kept' WHEN in_starting_book THEN 'updated' ELSE 'inserted' END AS origin,
    update_id, churn_probability, risk_adjusted_margin, risk_adjusted_clv
FROM {_current_book}
