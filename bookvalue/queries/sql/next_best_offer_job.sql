SELECT customer_id, round_even(deposit_value, 0) AS value_term_deposit,
    round_even(deposit_ev * 100, 0) / 100 AS ev_term_deposit,
    round_even(housing_ev * 100, 0) / 100 AS ev_housing_loan,
    round_even(personal_ev * 100, 0) / 100 AS ev_personal_loan,
    next_best_offer, nbo_expected_value, opportunity_value, opportunity_rank
FROM {_offers}
