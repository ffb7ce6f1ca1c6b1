-- Scored customers with unrounded expected values, best offer and rank.
WITH worth AS (
    SELECT *, if(balance IS NULL, NULL, 300 + 0.05::DOUBLE * greatest(balance, 0)) AS deposit_value
    FROM propensity_scores
), expected AS (
    SELECT *,
        propensity_term_deposit * deposit_value AS deposit_ev,
        if(housing = 'no', propensity_housing_loan * 1500, NULL) AS housing_ev,
        if(loan = 'no', propensity_personal_loan * 800, NULL) AS personal_ev
    FROM worth
), chosen AS (
    SELECT *,
        CASE greatest(deposit_ev, housing_ev, personal_ev)
            WHEN deposit_ev THEN 'Term Deposit'
            WHEN housing_ev THEN 'Housing Loan'
            WHEN personal_ev THEN 'Personal Loan'
        END AS next_best_offer,
        round_even(greatest(deposit_ev, housing_ev, personal_ev) * 100, 0) / 100 AS nbo_expected_value,
        round_even(
            (coalesce(deposit_ev, 0) + coalesce(housing_ev, 0) + coalesce(personal_ev, 0)) * 100, 0
        ) / 100 AS opportunity_value
    FROM expected
)
SELECT *, row_number() OVER (ORDER BY opportunity_value DESC, customer_id) AS opportunity_rank
FROM chosen
