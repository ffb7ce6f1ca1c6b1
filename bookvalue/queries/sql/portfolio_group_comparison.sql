SELECT comparison, side, count(customer_id) AS customers, coalesce(avg(clv), 0) AS avg_clv,
    coalesce(100 * avg(predicted_value), 0) AS churn_rate_pct
FROM (VALUES
    ('activity', 'Active', 1), ('activity', 'Inactive', 0), ('gender', 'Male', NULL), ('gender', 'Female', NULL)
) sides (comparison, side, flag)
LEFT JOIN {_book} ON if(comparison = 'gender', gender = side, active_member = flag)
GROUP BY comparison, side
