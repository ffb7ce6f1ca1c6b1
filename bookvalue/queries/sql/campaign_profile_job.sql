WITH profiled AS (
    SELECT column_name, if(column_type = 'VARCHAR', 'cat', 'num') AS kind
    FROM (DESCRIBE campaign_contacts)
    WHERE column_name NOT IN ('contact_id', 'branch_id', 'contacted_at', 'logged_at')
), cells AS (
    SELECT *, 1 AS one FROM (SELECT COLUMNS(*)::VARCHAR FROM campaign_contacts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, kind, count(one) AS row_count, count(DISTINCT value) AS distinct_values,
    count(one) - count(value) AS null_count, count(*) FILTER (value = 'unknown') AS unknown_count,
    unknown_count / nullif(row_count, 0) AS unknown_share,
    if(column_name IN ('y', 'housing', 'loan'), count(*) FILTER (value = 'yes') / nullif(row_count, 0), NULL)
        AS yes_rate
FROM profiled LEFT JOIN cells USING (column_name) GROUP BY column_name, kind
