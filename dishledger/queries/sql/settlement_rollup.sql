SELECT ['restaurant_month', 'restaurant', 'month', 'total'][grouping(restaurant, period) + 1]
    AS level,
    coalesce(restaurant, 'ALL') AS restaurant_id, coalesce(period, 'ALL') AS settlement_month,
    count(*) AS restaurant_days, sum(orders_count)::BIGINT AS orders_count,
    sum(orders_total_sum)::DECIMAL(24, 2) AS orders_total_sum,
    sum(COLUMNS('_fee$|_reward_'))::DECIMAL(28, 4)
FROM (
    SELECT * RENAME (restaurant_id AS restaurant), strftime(settlement_date, '%Y-%m') AS period
    FROM settlement_report
)
GROUP BY CUBE (restaurant, period)
HAVING count(*) > 0
