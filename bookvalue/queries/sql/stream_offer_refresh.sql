SELECT customer_id, timezone('UTC', last_scored_at) AS last_scored_at, propensity_term_deposit,
    propensity_housing_loan, propensity_personal_loan, next_best_offer, nbo_expected_value,
    opportunity_value
FROM {_refreshed_offers} WHERE products_updated > 0
