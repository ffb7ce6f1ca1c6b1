WITH banded AS (
    SELECT *, CASE WHEN age <= 0 THEN NULL WHEN age <= 30 THEN '(0, 30]' WHEN age <= 40 THEN '(30, 40]'
        WHEN age <= 50 THEN '(40, 50]' WHEN age <= 60 THEN '(50, 60]' WHEN age <= 120 THEN '(60, 120]'
        END AS age_band
    FROM campaign_contacts
), segments AS (
    SELECT dimension, segment, count(*) AS contacts, avg(if(y = 'yes', 1, 0)) AS uptake_rate, min(age) AS age
    FROM (UNPIVOT banded ON job, education, marital, housing, loan, poutcome, age_band
        INTO NAME dimension VALUE segment)
    GROUP BY dimension, segment
)
SELECT dimension, segment, (row_number() OVER (
        PARTITION BY dimension ORDER BY if(dimension = 'age_band', age, -uptake_rate), segment)
    )::INTEGER AS position, contacts, uptake_rate
FROM segments
