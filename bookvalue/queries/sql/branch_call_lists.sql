SELECT branch_id, (row_number() OVER best)::INTEGER AS call_order, customer_id, next_best_offer,
    opportunity_value, sum(opportunity_value) OVER best AS cum_opportunity
FROM {_offers} JOIN branches USING (branch_id)
WHERE next_best_offer IS NOT NULL
WINDOW best AS (PARTITION BY branch_id ORDER BY opportunity_rank)
QUALIFY call_order <= call_capacity
