WITH offers AS (
    SELECT *, if(y = 'yes', 1, 0) AS bought,
        CASE WHEN age < 18 THEN NULL WHEN age <= 30 THEN '18-30' WHEN age <= 40 THEN '31-40'
            WHEN age <= 50 THEN '41-50' WHEN age <= 60 THEN '51-60' WHEN age <= 120 THEN '60+' END AS band
    FROM {_offers}
), sections (section, segment, customers, measure, sort_key) AS (
    SELECT 'opp_by_age', band, count(*), avg(opportunity_value), min(age)
    FROM offers WHERE band IS NOT NULL GROUP BY band
    UNION ALL
    SELECT 'opp_by_job', job, count(*), avg(opportunity_value), -avg(opportunity_value)
    FROM offers GROUP BY job HAVING count(job) >= 300
    UNION ALL
    SELECT 'td_uptake_by_job', job, count(*), avg(bought), -avg(bought)
    FROM offers GROUP BY job HAVING count(job) >= 300
    UNION ALL
    SELECT 'td_base_rate', 'ALL', count(*), avg(bought), 0 FROM offers HAVING count(*) > 0
)
SELECT section, segment, (row_number() OVER (PARTITION BY section ORDER BY sort_key, segment))::INTEGER AS position,
    customers, measure
FROM sections
