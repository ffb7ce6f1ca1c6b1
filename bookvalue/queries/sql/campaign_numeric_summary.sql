WITH cells AS (
    UNPIVOT campaign_contacts ON age, balance, duration, campaign, pdays, previous INTO NAME column_name VALUE x
), exact AS (
    SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
        min(x)::DOUBLE AS minimum, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
        quantile_cont(x, 0.75) AS q75, max(x)::DOUBLE AS maximum
    FROM (SELECT unnest(['age', 'balance', 'duration', 'campaign', 'pdays', 'previous']) AS column_name)
    LEFT JOIN cells USING (column_name) GROUP BY column_name
)
SELECT column_name, value_count, round_even(COLUMNS(* EXCLUDE (column_name, value_count)) * 10, 0) / 10
FROM exact
