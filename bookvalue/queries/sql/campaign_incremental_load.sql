SELECT date_trunc('month', timezone('UTC', contacted_at))::DATE AS month_start, count(*) AS contacts,
    count(*) FILTER (y = 'yes') AS buyers,
    count(*) FILTER (date_trunc('month', timezone('UTC', logged_at)) > timezone('UTC', contacted_at))
        AS late_contacts,
    timezone('UTC', max(logged_at)) AS last_logged_at
FROM (SELECT DISTINCT * FROM campaign_contacts) GROUP BY 1
