SELECT md5(length(order_key) || ':' || order_key) AS id,
    order_key, order_status, user_id, restaurant_id, ts
FROM winning_orders
