SELECT order_key, s.restaurant_id, product_id, ts::DATE AS sale_date, ts, order_status, user_id,
    user_name, restaurant_name, product_name, count, price, total_sum
FROM fct_product_sales s
JOIN dm_products USING (restaurant_id, product_id)
JOIN dm_restaurants USING (restaurant_id)
JOIN dm_orders USING (order_key)
JOIN dm_users USING (user_id)
