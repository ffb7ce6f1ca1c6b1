SELECT coalesce(credit_tier, '(missing)') AS credit_tier, count(*) AS customers, sum(clv) AS total_clv,
    count(*) FILTER (predicted_value = 1) AS predicted_churn,
    count(*) FILTER (clv < 0) AS negative_accounts,
    sum(greatest(clv, 0) * churn_probability) AS value_at_risk
FROM {_current_book} GROUP BY 1
