SELECT opportunity_rank, customer_id, age, job, balance,
    round_even(COLUMNS('^propensity_') * 1e3, 0) / 1e3,
    next_best_offer, nbo_expected_value, opportunity_value
FROM {_offers} WHERE opportunity_rank <= 500
