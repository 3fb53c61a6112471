SELECT restaurant_id, settlement_date,
    CASE WHEN s.orders_count IS NULL THEN 'insert' WHEN r.orders_count IS NULL THEN 'delete'
        ELSE 'update' END AS action,
    s.orders_count AS stored_orders_count, r.orders_count,
    s.orders_total_sum AS stored_total_sum, r.orders_total_sum,
    (coalesce(r.restaurant_reward_sum, 0) - coalesce(s.restaurant_reward_sum, 0))::DECIMAL(28, 4)
        AS reward_adjustment
FROM (SELECT * EXCLUDE (restaurant_name, action, cursor_ts) FROM settlement_increment) s
FULL JOIN stream_settlement r USING (restaurant_id, settlement_date)
WHERE s IS DISTINCT FROM r
