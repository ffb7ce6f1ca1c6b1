-- Scored customers with each product's newest usable update applied.
WITH newest AS (
    SELECT * FROM propensity_updates
    WHERE product IN ('term_deposit', 'housing_loan', 'personal_loan')
        AND isfinite(propensity) AND propensity BETWEEN 0 AND 1
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, product ORDER BY scored_at DESC, update_id DESC)
), per_customer AS (
    SELECT customer_id, count(*) AS products, max(scored_at) AS last_scored_at,
        max(propensity) FILTER (product = 'term_deposit') AS deposit,
        max(propensity) FILTER (product = 'housing_loan') AS mortgage,
        max(propensity) FILTER (product = 'personal_loan') AS personal
    FROM newest GROUP BY customer_id
)
SELECT customer_id, balance, housing, loan, last_scored_at,
    coalesce(products, 0)::INTEGER AS products_updated,
    coalesce(deposit, propensity_term_deposit) AS propensity_term_deposit,
    coalesce(mortgage, propensity_housing_loan) AS propensity_housing_loan,
    coalesce(personal, propensity_personal_loan) AS propensity_personal_loan
FROM propensity_scores LEFT JOIN per_customer USING (customer_id)
