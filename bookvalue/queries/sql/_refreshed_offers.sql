WITH merged AS {_merged_scores}
SELECT * FROM (WITH propensity_scores AS (SELECT * FROM merged) SELECT * FROM {_offers})
