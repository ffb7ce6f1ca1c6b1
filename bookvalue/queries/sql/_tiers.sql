SELECT * FROM (VALUES
    (1, 'Premium', 4000::DOUBLE, 'inf'::DOUBLE),
    (2, 'Standard', 1000, 4000),
    (3, 'Basic', 0, 1000),
    (4, 'Negative', '-inf'::DOUBLE, 0)
) tiers (position, tier, low, high)
