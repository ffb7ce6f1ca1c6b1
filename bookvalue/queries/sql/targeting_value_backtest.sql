WITH customers AS (
    SELECT *, coalesce(y = 'yes', false) AS buyer FROM {_offers} WHERE balance IS NOT NULL
), book AS (
    SELECT count(*) AS n, sum(deposit_value) FILTER (buyer) AS whole FROM customers
), ranked AS (
    SELECT 'expected_value' AS policy, row_number() OVER (ORDER BY deposit_ev DESC, customer_id) AS place, *
    FROM customers
    UNION ALL
    SELECT 'propensity', row_number() OVER (ORDER BY propensity_term_deposit DESC, customer_id), * FROM customers
    UNION ALL
    SELECT 'balance', row_number() OVER (ORDER BY balance DESC, customer_id), * FROM customers
), steps AS (
    SELECT policy, pct::INTEGER AS pct_customers, round_even(n * pct / 100, 0)::BIGINT AS calls, n, whole
    FROM unnest(['expected_value', 'propensity', 'balance']) p(policy), range(10, 101, 10) r(pct), book
)
SELECT s.policy, pct_customers, calls, count(*) FILTER (buyer) AS buyers,
    coalesce(sum(deposit_ev), 0) AS expected_value,
    coalesce(sum(deposit_value) FILTER (buyer), 0) AS realised_value,
    100 * realised_value / whole AS captured_pct,
    realised_value / nullif(calls, 0) / (whole / n) AS value_lift
FROM steps s LEFT JOIN ranked r ON r.policy = s.policy AND place <= calls
GROUP BY s.policy, pct_customers, calls, n, whole
