WITH split AS (
    SELECT DISTINCT file_name, line_no,
        regexp_full_match(raw_line || ';', '(("([^"]|"")*"|[^";]*);){17}') AS well_formed, [
            nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(raw_line || ';', '("(?:[^"]|"")*"|[^";]*);', 1)] AS fields
    FROM campaign_lines WHERE line_no <> 1 AND raw_line <> ''
), judged AS (
    SELECT file_name, line_no, if(well_formed AND list_bool_and([
        fields[i] IS NULL
            OR (regexp_full_match(fields[i], '[+-]?[0-9]+') AND try_cast(fields[i] AS INTEGER) IS NOT NULL)
        FOR i IN [1, 6, 10, 12, 13, 14, 15]]), fields, NULL) AS f
    FROM split
)
SELECT file_name, line_no, if(f IS NULL, 'bad', 'ok') AS status, f[1]::INTEGER AS age, f[2] AS job,
    f[3] AS marital, f[4] AS education, f[5] AS credit_default, f[6]::INTEGER AS balance,
    f[7] AS housing, f[8] AS loan, f[9] AS contact, f[10]::INTEGER AS contact_day,
    f[11] AS contact_month, f[12]::INTEGER AS duration, f[13]::INTEGER AS campaign,
    f[14]::INTEGER AS pdays, f[15]::INTEGER AS previous, f[16] AS poutcome, f[17] AS y
FROM judged
