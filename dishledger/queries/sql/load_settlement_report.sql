WITH saved AS (:saved),
added AS (
    SELECT s.restaurant_id, restaurant_name, ts::DATE AS settlement_date, max(ts) AS latest_ts,
        count(DISTINCT order_key) AS orders_count,
            sum(total_sum)::DECIMAL(24, 2) AS orders_total_sum,
        sum(bonus_payment)::DECIMAL(24, 2) AS orders_bonus_payment_sum,
        sum(bonus_grant) AS orders_bonus_granted_sum,
        0.25 * orders_total_sum AS order_processing_fee,
        orders_total_sum - order_processing_fee - orders_bonus_payment_sum AS restaurant_reward_sum
    FROM load_fct_product_sales__now s
    JOIN load_dm_restaurants__now USING (restaurant_id)
    JOIN load_dm_orders__now USING (order_key)
    WHERE order_status = 'CLOSED' AND ts > :cursor AND ts <= :settled_until
    GROUP BY 1, 2, 3
)
SELECT restaurant_id, first(restaurant_name ORDER BY latest_ts NULLS FIRST) AS restaurant_name,
    settlement_date, sum(orders_count)::BIGINT AS orders_count,
    if(count(COLUMNS('^orders_.*_sum$')) = count(*), sum(COLUMNS('^orders_.*_sum$')), NULL)
        ::DECIMAL(24, 2),
    if(count(COLUMNS('_fee$|_reward_')) = count(*), sum(COLUMNS('_fee$|_reward_')), NULL)
        ::DECIMAL(28, 4),
    CASE WHEN count(*) = 2 THEN 'updated' WHEN count(latest_ts) = 1 THEN 'inserted' ELSE 'kept' END
        AS action,
    coalesce((SELECT max(latest_ts) FROM added), (FROM saved)) AS cursor_ts
FROM (SELECT * FROM load_settlement_report__before UNION ALL BY NAME SELECT * FROM added)
GROUP BY restaurant_id, settlement_date
