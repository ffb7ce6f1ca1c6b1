SELECT v.view_id, b.*
FROM portfolio_views v
JOIN {_book} b
    ON v.gender IN ('ALL', b.gender)
    AND v.credit_tier IN ('ALL', b.credit_tier)
    AND v.product_segment IN ('ALL', b.product_segment)
    AND v.age_group IN ('ALL', b.age_group)
    AND v.tenure_group IN ('ALL', b.tenure_group)
    AND v.active_member IN ('ALL', b.active_member::VARCHAR)
