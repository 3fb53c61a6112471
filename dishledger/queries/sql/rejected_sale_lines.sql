SELECT event_id, loaded_at, line_no, order_key, product_id, total_sum,
    CASE WHEN event_ts IS NULL THEN 'no_time'
        WHEN (order_key IN (SELECT order_key FROM dm_orders)) IS NOT TRUE THEN 'unknown_order'
        WHEN (product_id IN (SELECT product_id FROM dm_products)) IS NOT TRUE THEN 'unknown_product'
        ELSE 'repeated' END AS reason
FROM sale_lines
QUALIFY reason != 'repeated' OR row_number() OVER (
    PARTITION BY order_key, product_id
    ORDER BY event_ts NULLS LAST, event_id, loaded_at, line_no) > 1
