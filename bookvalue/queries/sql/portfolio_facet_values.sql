WITH book AS (SELECT gender, credit_tier, product_segment, age_group, tenure_group FROM {_book})
SELECT unnest(['gender', 'credit_tier', 'product_segment', 'age_group', 'tenure_group']) AS facet,
    0 AS position, 'ALL' AS choice, (SELECT count(*) FROM book) AS customers
UNION ALL
SELECT facet, (row_number() OVER (PARTITION BY facet ORDER BY choice))::INTEGER, choice, count(*)
FROM (UNPIVOT book ON COLUMNS(*) INTO NAME facet VALUE choice) GROUP BY facet, choice
