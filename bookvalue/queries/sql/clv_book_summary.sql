SELECT count(*) AS customers, count(risk_adjusted_clv) AS valued_customers,
    coalesce(sum(risk_adjusted_clv), 0) AS total_clv, avg(risk_adjusted_clv) AS avg_clv,
    median(risk_adjusted_clv) AS median_clv, count(*) FILTER (clv < 0) AS negative_accounts,
    count(*) FILTER (predicted_value = 1) AS predicted_churners,
    avg(pd_risk) AS avg_pd_risk, avg(prediction_confidence) AS avg_confidence
FROM {_book}
