WITH portfolio_views AS (
    SELECT 0 AS view_id, 'ALL' AS gender, 'ALL' AS credit_tier, 'ALL' AS product_segment,
        'ALL' AS age_group, 'ALL' AS tenure_group, 'ALL' AS active_member
)
SELECT * EXCLUDE (view_id) FROM {portfolio_dashboard_job}
