WITH dated AS (
    SELECT *, date_trunc('month', timezone('UTC', contacted_at))::DATE AS month_start,
        least(9, floor(score * 10)) AS bin
    FROM {_judged} WHERE contacted_at IS NOT NULL
), months AS (
    SELECT product, month_start, count(*) AS customers, avg(score) AS mean_score,
        avg(label) AS actual_rate, avg(pow(score - label, 2)) AS brier
    FROM dated GROUP BY ALL
), shares AS (
    SELECT m.product, m.month_start,
        (count(*) FILTER (d.month_start = m.month_start AND d.bin = m.bin) + 0.5) / (m.customers + 5) AS a,
        (count(*) FILTER (year(d.month_start) < 2024 AND d.bin = m.bin) + 0.5)
            / (count(*) FILTER (year(d.month_start) < 2024) + 5) AS b
    FROM (SELECT *, unnest(range(10)) AS bin FROM months) m JOIN dated d USING (product)
    GROUP BY m.product, m.month_start, m.bin, m.customers
)
SELECT months.*, sum((a - b) * ln(a / b)) AS psi
FROM months JOIN shares USING (product, month_start) GROUP BY ALL
