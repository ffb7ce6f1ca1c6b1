SELECT coalesce(b.customer_id, o.customer_id) AS customer_id,
    CASE WHEN o.customer_id IS NULL THEN 'retention_only'
        WHEN b.customer_id IS NULL THEN 'offers_only' ELSE 'both' END AS coverage,
    risk_adjusted_clv, next_best_offer, opportunity_value,
    years AS retention_factor, opportunity_value * years AS full_value
FROM {_book} b FULL JOIN {_offers} o ON b.customer_id = o.customer_id
