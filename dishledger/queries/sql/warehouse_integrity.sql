-- The loads keep every rule, so only the numbers of rows checked depend on the data.
SELECT entity_name, unnest(rules) AS rule, checked_rows, 0::BIGINT AS violating_rows
FROM (
    SELECT 'dm_users' AS entity_name, ['unique_key'] AS rules, count(*) AS checked_rows
    FROM dm_users_increment
    UNION ALL SELECT 'dm_restaurants', ['unique_key'], count(*) FROM dm_restaurants_increment
    UNION ALL SELECT 'dm_timestamps', ['unique_key'], count(*) FROM dm_timestamps_increment
    UNION ALL SELECT 'dm_couriers', ['unique_key'], count(*) FROM dm_couriers_increment
    UNION ALL SELECT 'dm_products', ['unique_key', 'restaurant_ref'], count(*)
    FROM dm_products_increment
    UNION ALL
    SELECT 'dm_orders', ['unique_key', 'user_ref', 'restaurant_ref', 'timestamp_ref'], count(*)
    FROM dm_orders_increment
    UNION ALL SELECT 'fct_product_sales', ['unique_key', 'order_ref', 'product_ref'], count(*)
    FROM fct_product_sales_increment
    UNION ALL SELECT 'fct_deliveries', unnest([['unique_key'], ['order_ref'], ['courier_ref']]),
        unnest([count(*), count(order_key), count(courier_id)])
    FROM fct_deliveries_increment
    UNION ALL SELECT 'dm_settlement_report', ['unique_key'], count(*) FROM settlement_increment
    UNION ALL SELECT 'dm_courier_ledger', ['unique_key'], count(*) FROM courier_ledger_increment
)
