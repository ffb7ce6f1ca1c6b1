WITH called AS (SELECT DISTINCT *, if(y = 'yes', 1, 0) AS bought FROM campaign_contacts)
SELECT branch_id, sales_area, count(contact_id) AS contacts, count(*) FILTER (bought = 1) AS buyers,
    avg(bought) AS uptake_rate, avg(bought) / (SELECT nullif(avg(bought), 0) FROM called) AS lift,
    sum(coalesce(campaign, 0)) / nullif(sum(bought), 0) AS calls_per_sale,
    median(balance) AS median_balance, median(duration) AS median_duration
FROM branches LEFT JOIN called USING (branch_id) GROUP BY branch_id, sales_area
