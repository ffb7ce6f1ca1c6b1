WITH contacts AS (SELECT housing, loan, if(y = 'yes', 1, 0) AS bought FROM campaign_contacts),
answered AS (SELECT * FROM contacts WHERE housing IS NOT NULL AND loan IS NOT NULL),
pairings AS (
    SELECT housing, unnest((SELECT list(DISTINCT loan) FROM answered)) AS loan
    FROM (SELECT DISTINCT housing FROM answered)
)
SELECT housing, loan, count(bought) AS contacts,
    round_even(count(bought) / (SELECT count(*) FROM answered) * 100 * 10, 0) / 10 AS book_pct,
    avg(bought) AS uptake_rate,
    (SELECT avg(bought) FROM contacts WHERE contacts.housing = pairings.housing) AS housing_uptake_rate
FROM pairings LEFT JOIN answered USING (housing, loan) GROUP BY housing, loan
