SELECT view_id, count(customer_id) AS customers,
    coalesce(sum(clv), 0) AS total_clv, coalesce(avg(clv), 0) AS avg_clv,
    count(*) FILTER (predicted_value = 0) AS predicted_loyal,
    count(*) FILTER (predicted_value = 1) AS predicted_churn,
    coalesce(avg(predicted_value), 0) AS churn_rate,
    count(*) FILTER (clv < 0) AS negative_accounts,
    coalesce(avg((clv < 0)::INTEGER), 0) AS negative_share,
    coalesce(sum(greatest(clv, 0) * churn_probability), 0) AS value_at_risk,
    value_at_risk / greatest(total_clv, 1) AS value_at_risk_share,
    coalesce(avg(churn_probability), 0) AS avg_churn_probability
FROM portfolio_views LEFT JOIN {_viewed_book} USING (view_id) GROUP BY view_id
