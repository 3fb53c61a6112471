WITH stored AS (
    SELECT * EXCLUDE (courier_name, previous_reward_sum, action) FROM courier_ledger_increment
),
recomputed AS (
    SELECT * FROM stream_courier_ledger SEMI JOIN stored USING (settlement_year, settlement_month)
)
SELECT courier_id, settlement_year, settlement_month,
    CASE WHEN s.orders_count IS NULL THEN 'insert' WHEN r.orders_count IS NULL THEN 'delete'
        ELSE 'update' END AS action,
    s.orders_count AS stored_orders_count, r.orders_count,
    s.courier_reward_sum AS stored_reward_sum, r.courier_reward_sum,
    (coalesce(r.courier_reward_sum, 0) - coalesce(s.courier_reward_sum, 0))::DECIMAL(28, 4)
        AS reward_adjustment
FROM stored s
FULL JOIN recomputed r USING (courier_id, settlement_year, settlement_month)
WHERE s IS DISTINCT FROM r
