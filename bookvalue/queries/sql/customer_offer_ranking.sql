WITH candidates AS (
    SELECT customer_id, unnest([1, 2, 3]) AS precedence,
        unnest(['Term Deposit', 'Housing Loan', 'Personal Loan']) AS product,
        unnest([deposit_ev, housing_ev, personal_ev]) AS expected_value
    FROM {_offers}
)
SELECT customer_id, product, expected_value,
    (row_number() OVER (PARTITION BY customer_id ORDER BY expected_value DESC, precedence))::INTEGER
        AS offer_position,
    row_number() OVER (PARTITION BY product ORDER BY expected_value DESC, customer_id) AS product_rank
FROM candidates WHERE expected_value IS NOT NULL
