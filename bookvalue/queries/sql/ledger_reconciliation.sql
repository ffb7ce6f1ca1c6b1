WITH latest AS (
    SELECT * FROM {ledger_normalisation} WHERE customer_id IS NOT NULL
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY customer_id)
)
SELECT coalesce(b.customer_id, l.customer_id) AS customer_id,
    CASE WHEN l.customer_id IS NULL THEN 'model_only'
        WHEN b.customer_id IS NULL THEN 'ledger_only' ELSE 'both' END AS coverage,
    entry_id, b.risk_adjusted_margin AS model_margin, l.risk_adjusted_margin AS ledger_margin,
    l.risk_adjusted_margin - b.risk_adjusted_margin AS margin_gap, b.risk_adjusted_clv AS model_clv,
    l.risk_adjusted_margin
        * list_sum([pow(l.survival_probability / 1.1, t) FOR t IN range(1, 6)]) AS ledger_clv
FROM {_book} b FULL JOIN latest l ON b.customer_id = l.customer_id
