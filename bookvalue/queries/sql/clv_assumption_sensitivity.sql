WITH scenarios AS (
    SELECT *, unnest([1, 3, 5, 10]) AS horizon_years FROM (SELECT unnest([0, 5, 10, 15]) AS discount_pct)
), revalued AS (
    SELECT discount_pct, horizon_years, churn_probability,
        m * list_sum([pow(s / (1 + discount_pct / 100), t) FOR t IN range(1, horizon_years + 1)]) AS value
    FROM scenarios LEFT JOIN {_book} ON m IS NOT NULL
)
SELECT discount_pct, horizon_years, count(value) AS customers,
    coalesce(sum(value), 0) AS total_clv, coalesce(avg(value), 0) AS avg_clv,
    count(*) FILTER (round_even(value * 100, 0) >= 400000) AS premium_accounts,
    coalesce(sum(greatest(value, 0) * churn_probability), 0) AS value_at_risk
FROM revalued GROUP BY ALL
