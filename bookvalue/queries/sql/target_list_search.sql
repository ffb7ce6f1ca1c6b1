WITH targets AS {offer_target_list},
hits AS (
    SELECT 1 AS request, -balance::BIGINT AS sort_key, * FROM targets
    WHERE contains(lower(customer_id), 'man') OR contains(lower(job), 'man')
    UNION ALL
    SELECT 2, age, * FROM targets WHERE contains(lower(customer_id), 'mi') OR contains(lower(job), 'mi')
)
SELECT request,
    (row_number() OVER (PARTITION BY request ORDER BY sort_key NULLS LAST, opportunity_rank))::INTEGER AS position,
    opportunity_rank, customer_id, age, job, balance, next_best_offer, opportunity_value,
    count(*) OVER (PARTITION BY request) AS shown, (SELECT count(*) FROM targets) AS listed
FROM hits
