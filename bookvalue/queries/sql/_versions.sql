-- Every scored account and every update of one, valued. The starting rows have no update_id.
WITH versions AS (
    SELECT *, false AS is_closed FROM churn_predictions
    UNION ALL BY NAME
    SELECT DISTINCT * FROM prediction_updates
), inputs AS (
    SELECT *,
        (0.04::DOUBLE * balance + 0.005::DOUBLE * estimated_salary) * revenue_noise AS revenue,
        (850 - credit_score::DOUBLE) / 2500 AS risk,
        if(predicted_value = 1, 1 - prediction_confidence, prediction_confidence) AS s,
        if(predicted_value = 1, prediction_confidence, 1 - prediction_confidence) AS churn_probability
    FROM versions
    -- File statistics leave NaN out, so a range test alone may be skipped as always true.
    WHERE is_closed OR (
        predicted_value IN (0, 1) AND isfinite(prediction_confidence) AND prediction_confidence BETWEEN 0 AND 1)
), revenues AS (
    SELECT *,
        if(isfinite(revenue), round_even(greatest(50, revenue) * 100, 0) / 100, NULL) AS base_revenue,
        100 + 50 * products_number::DOUBLE + 25 * active_member::DOUBLE AS allocated_cost,
        if(risk IS NULL, NULL, round_even(least(0.25, greatest(0.005, risk)) * 1e4, 0) / 1e4) AS pd_risk,
        s / 1.1 + pow(s / 1.1, 2) + pow(s / 1.1, 3) + pow(s / 1.1, 4) + pow(s / 1.1, 5) AS years
    FROM inputs
), costs AS (
    SELECT *, if(isfinite(ftp_rate), round_even(base_revenue * ftp_rate * 100, 0) / 100, NULL) AS ftp_cost
    FROM revenues
), margins AS (
    SELECT *, (base_revenue - ftp_cost - allocated_cost) * (1 - pd_risk) AS m FROM costs
)
SELECT *,
    round_even(s * 1e4, 0) / 1e4 AS survival_probability,
    round_even(m * 100, 0) / 100 AS risk_adjusted_margin,
    round_even(m * years * 100, 0) / 100 AS risk_adjusted_clv,
    coalesce(round_even(m * years * 100, 0) / 100, 0) AS clv
FROM margins
