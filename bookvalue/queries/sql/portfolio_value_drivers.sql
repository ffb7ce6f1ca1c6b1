WITH figures AS (
    SELECT clv, [if(isfinite(x), x, 0) FOR x IN [balance, products_number, health_score, credit_score, tenure]] AS x
    FROM {_book}
), coefficients AS (
    SELECT [corr(x[1], clv), corr(x[2], clv), corr(x[3], clv), corr(x[4], clv), corr(x[5], clv)] AS pearson
    FROM figures
)
SELECT unnest(['balance', 'products_number', 'health_score', 'credit_score', 'tenure']) AS driver,
    unnest([if(isfinite(r), r, 0) FOR r IN pearson]) AS correlation
FROM coefficients
