WITH stored AS (
    SELECT 'dm_users' AS entity_name, action, cursor_ts, NULL::DECIMAL(28, 4) AS amount
    FROM load_dm_users__heir2
    UNION ALL SELECT 'dm_restaurants', action, cursor_ts, NULL FROM load_dm_restaurants__heir2
    UNION ALL SELECT 'dm_timestamps', action, cursor_ts, NULL FROM load_dm_timestamps__heir2
    UNION ALL SELECT 'dm_couriers', action, NULL, NULL FROM load_dm_couriers__heir2
    UNION ALL SELECT 'dm_products', action, cursor_ts, NULL FROM load_dm_products__heir2
    UNION ALL SELECT 'dm_orders', action, cursor_ts, NULL FROM load_dm_orders__heir2
    UNION ALL SELECT 'fct_deliveries', action, cursor_ts, NULL FROM load_fct_deliveries__heir2
    UNION ALL SELECT 'fct_product_sales', action, cursor_ts, total_sum
    FROM load_fct_product_sales__heir2
    UNION ALL SELECT 'dm_settlement_report', action, cursor_ts, restaurant_reward_sum
    FROM load_settlement_report__heir2
)
SELECT entity_name, max(update_ts) FILTER (entity_name <> 'dm_couriers') AS start_cursor_ts,
    count(*) FILTER (action = 'inserted') AS rows_inserted,
    count(*) FILTER (action = 'updated') AS rows_updated,
    count(*) AS row_count, sum(amount)::DECIMAL(28, 4) AS amount_sum, max(cursor_ts) AS cursor_ts
FROM stored
LEFT JOIN wf_settings USING (entity_name)
GROUP BY entity_name
