WITH texts AS (
    SELECT entry_id, customer_id, [
        predicted_value, prediction_confidence, survival_override, booked_revenue, booked_ftp,
        booked_service_cost, rated_pd, margin_override] AS typed
    FROM finance_ledger
), numbers AS (
    SELECT *, [
        if(regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(t AS DOUBLE)), try_cast(t AS DOUBLE), NULL) FOR t IN typed] AS n
    FROM texts
), figures AS (
    SELECT *, coalesce(n[2], 0) AS c, coalesce(n[4], 0) AS revenue, coalesce(n[5], 0) AS funding_cost,
        coalesce(n[6], 0) AS service_cost, coalesce(n[7], 0) AS pd_risk
    FROM numbers
)
SELECT entry_id, customer_id, revenue, funding_cost, service_cost, pd_risk,
    if(n[1] = 1, c, 1 - c) AS churn_probability,
    coalesce(n[3], if(n[1] = 1, 1 - c, c)) AS survival_probability,
    revenue - funding_cost - service_cost AS net_operating_margin,
    if(n[8] <> 0, n[8], (revenue - funding_cost - service_cost) * (1 - pd_risk)) AS risk_adjusted_margin
FROM figures
