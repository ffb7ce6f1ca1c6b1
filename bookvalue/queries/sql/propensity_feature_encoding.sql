WITH contacts AS (SELECT DISTINCT * FROM campaign_contacts),
cells AS (
    SELECT contact_id, contacted_at, unnest(range(7)) AS place,
        unnest([job, marital, education, credit_default, contact, contact_month, poutcome]) AS value
    FROM contacts
), vocabulary AS (
    SELECT place, value, (row_number() OVER (ORDER BY place, value) - 1)::INTEGER AS slot
    FROM cells WHERE value IS NOT NULL AND contacted_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    GROUP BY place, value
), hot AS (
    SELECT contact_id, list(slot ORDER BY slot) AS slots
    FROM cells JOIN vocabulary USING (place, value) GROUP BY contact_id
)
SELECT contact_id, if(y = 'yes', 1, 0) AS label, coalesce(slots, []) AS hot_slots,
    (SELECT count(*) FROM vocabulary)::INTEGER AS slot_count,
    [age, balance, contact_day, campaign, pdays, previous,
        if(housing = 'yes', 1, 0), if(loan = 'yes', 1, 0)]::DOUBLE[] AS numeric_features
FROM contacts LEFT JOIN hot USING (contact_id)
