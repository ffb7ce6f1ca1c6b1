WITH readings AS (
    SELECT customer_id, predicted_value, risk_adjusted_clv AS corrected_clv,
        round_even(
            m * list_sum([pow((1 - prediction_confidence) / 1.1, t) FOR t IN range(1, 6)]) * 100, 0
        ) / 100 AS naive_clv
    FROM {_book} WHERE risk_adjusted_clv IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY corrected_clv DESC, customer_id) AS corrected_rank,
        row_number() OVER (ORDER BY naive_clv DESC, customer_id) AS naive_rank
    FROM readings
)
SELECT *, naive_rank - corrected_rank AS places_gained FROM ranked
