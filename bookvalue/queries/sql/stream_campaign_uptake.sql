SELECT branch_id, date_trunc('week', timezone('UTC', contacted_at))::DATE AS week_start,
    count(*) AS contacts, count(*) FILTER (y = 'yes') AS buyers,
    avg(if(y = 'yes', 1, 0)) AS uptake_rate, sum(coalesce(duration, 0))::BIGINT AS talk_seconds
FROM (SELECT DISTINCT * FROM campaign_contacts) WHERE branch_id IS NOT NULL GROUP BY 1, 2
