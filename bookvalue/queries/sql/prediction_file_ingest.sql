WITH split AS (
    SELECT DISTINCT file_name, line_no, raw_line,
        if(regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)*'), [
            nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)], NULL) AS fields
    FROM prediction_lines
), headers AS (
    SELECT file_name, raw_line AS header, len(fields) AS width,
        list_append(
            [list_position(fields, name) FOR name IN [
                'CUSTOMER_ID', 'PRODUCT_SEGMENT', 'CREDIT_SCORE', 'BALANCE', 'ESTIMATED_SALARY',
                'PRODUCTS_NUMBER', 'ACTIVE_MEMBER', 'PredictedValue']],
            list_position([starts_with(f, 'PredictionConfidence') FOR f IN fields], true)) AS places
    FROM split WHERE line_no = 1
), judged AS (
    SELECT file_name, line_no, [fields[place] FOR place IN places] AS picked,
        CASE WHEN list_count(places) IS DISTINCT FROM 9 THEN 'bad_file'
            WHEN len(fields) = width AND raw_line <> header THEN 'ok' ELSE 'bad_line' END AS status
    FROM split LEFT JOIN headers USING (file_name)
    WHERE line_no <> 1 AND raw_line <> ''
), typed AS (
    SELECT *, if(status = 'ok', picked, NULL) AS t, [
        if(status = 'ok' AND regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(f AS DOUBLE)), try_cast(f AS DOUBLE), NULL) FOR f IN picked] AS n
    FROM judged
)
SELECT file_name, line_no, status, t[1] AS customer_id, t[2] AS product_segment, n[3] AS credit_score,
    n[4] AS balance, n[5] AS estimated_salary, n[6] AS products_number, n[7] AS active_member,
    n[8] AS predicted_value, n[9] AS prediction_confidence
FROM typed
