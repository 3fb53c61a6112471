WITH saved AS (:saved),
usable AS (
    SELECT sale_lines.*, restaurant_id FROM sale_lines
    SEMI JOIN load_dm_orders__now USING (order_key)
    JOIN load_dm_products__now USING (product_id)
    WHERE loaded_at < :cutoff AND event_ts > :cursor
),
fresh AS (
    SELECT * FROM usable
    ANTI JOIN load_fct_product_sales__before USING (order_key, restaurant_id, product_id)
    QUALIFY row_number() OVER (
        PARTITION BY order_key, restaurant_id, product_id
        ORDER BY event_ts, event_id, loaded_at, line_no) = 1
)
SELECT order_key, restaurant_id, product_id, count, price, total_sum, bonus_payment, bonus_grant,
    action,
    coalesce(
        (SELECT max(event_ts) FROM usable SEMI JOIN fresh USING (restaurant_id, product_id)),
        (FROM saved)) AS cursor_ts
FROM (
    SELECT * REPLACE ('kept' AS action) FROM load_fct_product_sales__before
    UNION ALL BY NAME
    SELECT *, 'inserted' AS action FROM fresh
)
