WITH segments AS {offer_segment_report},
objects (path, fields) AS (
    SELECT 'kpis', to_json(k) FROM {offer_book_kpis} k
    UNION ALL
    SELECT 'models/' || product, json_merge_patch(to_json(m), '{"product": null}') FROM {propensity_metrics} m
    UNION ALL
    SELECT 'gains/' || product, json_merge_patch(to_json(g), '{"product": null}') FROM {gains_curve_arrays} g
    UNION ALL
    SELECT 'nbo_mix/' || (position - 1), json_object('product', product, 'customers', customers, 'value', value)
    FROM {offer_mix}
    UNION ALL
    SELECT 'target_list/' || (opportunity_rank - 1), to_json(t) FROM {offer_target_list} t
    UNION ALL
    SELECT if(section = 'td_base_rate', section, section || '/' || (position - 1)),
        CASE section
            WHEN 'opp_by_age' THEN json_object('band', segment, 'avg', measure)
            WHEN 'opp_by_job' THEN json_object('job', segment, 'avg', measure, 'n', customers)
            WHEN 'td_uptake_by_job' THEN json_object('job', segment, 'rate', measure, 'n', customers)
            ELSE to_json(measure)
        END
    FROM segments
)
SELECT objects.path || translate(node.fullkey, '.[]$"', '//') AS path,
    if(node.type = 'VARCHAR', NULL, try_cast(node.atom AS DOUBLE)) AS number_value,
    if(node.type = 'VARCHAR', node.atom ->> '$', NULL) AS text_value
FROM objects JOIN LATERAL json_tree(fields) node ON node.type NOT IN ('OBJECT', 'ARRAY', 'NULL')
