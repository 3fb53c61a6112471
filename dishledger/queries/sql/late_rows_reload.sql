WITH counted AS (
    SELECT order_key, restaurant_id, product_id
    FROM load_fct_product_sales__run2 s
    JOIN (SELECT order_key, ts FROM load_dm_orders__run2) USING (order_key)
    WHERE s.action = 'kept'
        OR ts > coalesce((SELECT max(cursor_ts) FROM load_settlement_report__run1), '-infinity')
),
recomputed AS (
    SELECT s.restaurant_id, ts::DATE AS settlement_date, count(DISTINCT order_key) AS orders_count,
        sum(total_sum)::DECIMAL(24, 2) AS revenue, sum(bonus_payment)::DECIMAL(24, 2) AS paid,
        sum(bonus_grant) AS granted
    FROM load_fct_product_sales__run3 s
    LEFT JOIN counted USING (order_key, restaurant_id, product_id)
    JOIN load_dm_orders__run3 USING (order_key)
    WHERE order_status = 'CLOSED'
    GROUP BY 1, 2
    HAVING count(counted.order_key) < count(*)
)
SELECT restaurant_id, settlement_date, if(s.orders_count IS NULL, 'insert', 'update') AS action,
    s.orders_count AS stored_orders_count, r.orders_count,
    s.orders_total_sum AS stored_total_sum, revenue AS orders_total_sum,
    (coalesce(0.75 * revenue - paid, 0) - coalesce(restaurant_reward_sum, 0))::DECIMAL(28, 4)
        AS reward_adjustment
FROM recomputed r
LEFT JOIN settlement_increment s USING (restaurant_id, settlement_date)
WHERE (r.orders_count, revenue, paid, granted) IS DISTINCT FROM
    (s.orders_count, s.orders_total_sum, orders_bonus_payment_sum, orders_bonus_granted_sum)
