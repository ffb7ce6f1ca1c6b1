SELECT customer_id, b.risk_adjusted_clv AS book_clv, min(w.scored_at) AS first_warned_at,
    first(w.churn_probability ORDER BY w.scored_at, w.update_id) AS churn_probability,
    count(*) AS warnings
FROM {_book} b JOIN {stream_clv_valuation} w USING (customer_id)
WHERE b.risk_adjusted_clv >= 2000 AND b.churn_probability < 0.5 AND w.churn_probability >= 0.5
GROUP BY customer_id, b.risk_adjusted_clv
