WITH earlier AS (SELECT customer_id, clv, tier FROM {_book} JOIN {_tiers} ON clv >= low AND clv < high),
later AS (SELECT customer_id, clv, tier FROM {_current_book} JOIN {_tiers} ON clv >= low AND clv < high)
SELECT coalesce(earlier.tier, 'Absent') AS from_tier, coalesce(later.tier, 'Absent') AS to_tier,
    count(*) AS customers,
    coalesce(sum(earlier.clv), 0) AS value_before, coalesce(sum(later.clv), 0) AS value_after
FROM earlier FULL JOIN later USING (customer_id) GROUP BY ALL
