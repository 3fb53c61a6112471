SELECT order_key, finding, restaurant_id, cost, total_sum AS sales_sum
FROM (
    SELECT order_key, 'no_sales' AS finding FROM order_totals WHERE line_count = 0
    UNION SELECT order_key, 'no_delivery' FROM order_totals WHERE delivery_count = 0
    UNION SELECT order_key, 'several_deliveries' FROM order_totals WHERE delivery_count > 1
    UNION SELECT order_key, 'no_courier' FROM fct_deliveries WHERE courier_id IS NULL
    UNION SELECT order_key, 'cost_differs'
    FROM order_totals JOIN winning_orders USING (order_key) WHERE cost != total_sum
    UNION SELECT order_key, 'other_restaurant'
    FROM fct_product_sales ANTI JOIN dm_orders USING (order_key, restaurant_id)
)
JOIN winning_orders o USING (order_key)
JOIN order_totals USING (order_key)
WHERE o.order_status = 'CLOSED'
