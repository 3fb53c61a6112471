-- The courier tiers: the range of mean ratings, the share of revenue and the floor.
SELECT * FROM (VALUES
    (1, '-inf'::DOUBLE, 4.0::DOUBLE, 0.05, 100),
    (2, 4.0, 4.5, 0.07, 150),
    (3, 4.5, 4.9, 0.08, 175),
    (4, 4.9, 'inf'::DOUBLE, 0.10, 200)
) AS tiers(tier, from_rating, to_rating, revenue_share, pay_floor)
