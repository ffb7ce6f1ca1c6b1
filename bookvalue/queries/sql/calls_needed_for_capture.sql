WITH reach AS (
    SELECT product, score, count(*) OVER downwards AS calls, sum(label) OVER downwards AS reached,
        count(*) OVER (PARTITION BY product) AS n, sum(label) OVER (PARTITION BY product) AS buyers
    FROM {_judged} WINDOW downwards AS (PARTITION BY product ORDER BY score DESC)
)
SELECT product, target_pct, score AS threshold, calls, reached::BIGINT AS buyers_reached,
    100 * calls / n AS called_pct, (reached / calls) / (buyers / n) AS lift
FROM (SELECT *, unnest([25, 50, 75, 90]) AS target_pct FROM reach)
WHERE buyers > 0 AND 100 * reached >= target_pct * buyers
QUALIFY 1 = row_number() OVER (PARTITION BY product, target_pct ORDER BY score DESC)
