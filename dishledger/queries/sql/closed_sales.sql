SELECT s.*, ts, user_id
FROM fct_product_sales s
JOIN dm_orders USING (order_key)
WHERE order_status = 'CLOSED'
