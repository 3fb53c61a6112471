SELECT order_key, restaurant_id, product_id, count, price, total_sum, bonus_payment, bonus_grant
FROM sale_lines
SEMI JOIN dm_orders USING (order_key)
JOIN dm_products USING (product_id)
WHERE event_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_key, restaurant_id, product_id
    ORDER BY event_ts, event_id, loaded_at, line_no) = 1
