SELECT order_key, s.restaurant_id, s.product_id, price, product_price AS menu_price,
    CASE WHEN active_from IS NULL THEN 'off_menu' WHEN price = product_price THEN 'match'
        WHEN price < product_price THEN 'below' WHEN price > product_price THEN 'above'
        ELSE 'unknown' END AS verdict,
    (count * (price - product_price)::DECIMAL(24, 2))::DECIMAL(24, 2) AS difference_sum
FROM fct_product_sales s
JOIN dm_orders USING (order_key)
LEFT JOIN product_price_history h ON h.restaurant_id = s.restaurant_id
    AND h.product_id = s.product_id
    AND active_from <= ts AND ts < active_to
