SELECT 'dm_users' AS entity_name, count(*) AS row_count, NULL::DECIMAL(28, 4) AS amount_sum,
    max(cursor_ts) AS cursor_ts
FROM load_dm_users__run2
UNION ALL SELECT 'dm_restaurants', count(*), NULL, max(cursor_ts) FROM load_dm_restaurants__run2
UNION ALL SELECT 'dm_timestamps', count(*), NULL, max(cursor_ts) FROM load_dm_timestamps__run2
UNION ALL SELECT 'dm_couriers', count(*), NULL, NULL FROM load_dm_couriers__run2
UNION ALL SELECT 'dm_products', count(*), NULL, max(cursor_ts) FROM load_dm_products__run2
UNION ALL SELECT 'dm_orders', count(*), NULL, max(cursor_ts) FROM load_dm_orders__run2
UNION ALL SELECT 'fct_deliveries', count(*), NULL, max(cursor_ts) FROM load_fct_deliveries__run2
UNION ALL SELECT 'fct_product_sales', count(*), sum(total_sum)::DECIMAL(28, 4), max(cursor_ts)
FROM load_fct_product_sales__run2
UNION ALL
SELECT 'dm_settlement_report', count(*), sum(restaurant_reward_sum)::DECIMAL(28, 4), max(cursor_ts)
FROM load_settlement_report__run2
