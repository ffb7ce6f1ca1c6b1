SELECT product, list_prepend(0, list(pct_customers ORDER BY decile)) AS pct_customers,
    list_prepend(0, list(cum_capture_pct ORDER BY decile)) AS cum_capture,
    list(decile_response_rate ORDER BY decile) AS decile_response, list(lift ORDER BY decile) AS lift
FROM {propensity_decile_gains} GROUP BY product
