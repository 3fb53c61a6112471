WITH all_deliveries AS (
    SELECT delivery_id, order_ts FROM usable_deliveries
    UNION ALL
    SELECT delivery_id, order_ts FROM ingest_deliveries_day
    WHERE object_value IN (SELECT payload FROM delivery_fields WHERE sound)
),
matched_lines AS (
    SELECT event_ts FROM sale_lines
    SEMI JOIN dm_orders USING (order_key)
    SEMI JOIN dm_products USING (product_id)
)
SELECT 'dm_users' AS entity_name, count(DISTINCT user_id) AS row_count,
    NULL::DECIMAL(28, 4) AS amount_sum, max(update_ts) AS cursor_ts
FROM user_documents WHERE sound AND user_id IS NOT NULL AND update_ts IS NOT NULL
UNION ALL SELECT 'dm_restaurants', count(DISTINCT object_id), NULL, max(update_ts)
FROM restaurant_documents WHERE sound AND object_id IS NOT NULL AND update_ts IS NOT NULL
UNION ALL SELECT 'dm_timestamps', count(*), NULL, max(ts) FROM dm_timestamps
UNION ALL SELECT 'dm_couriers', count(*), NULL, NULL
FROM (SELECT courier_id FROM dm_couriers UNION SELECT courier_id FROM ingest_couriers_snapshot)
UNION ALL SELECT 'dm_products', count(*), NULL, max(active_from) FROM dm_products
UNION ALL SELECT 'dm_orders', count(*), NULL, max(ts) FROM dm_orders
UNION ALL SELECT 'fct_deliveries', count(DISTINCT delivery_id), NULL, max(order_ts)
FROM all_deliveries
UNION ALL SELECT 'fct_product_sales', count(*), sum(total_sum)::DECIMAL(28, 4),
    (SELECT max(event_ts) FROM matched_lines)
FROM fct_product_sales
UNION ALL SELECT 'dm_settlement_report', count(*), sum(restaurant_reward_sum)::DECIMAL(28, 4),
    (SELECT max(ts) FROM closed_sales)
FROM settlement_report
