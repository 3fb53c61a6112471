-- The rows that each load reads, with the time that it selects them by, and one row without a time.
SELECT entity_name, row_ts, loaded_at, update_ts AS cursor_ts
FROM (
    SELECT 'dm_users' AS entity_name, update_ts AS row_ts, loaded_at FROM user_documents WHERE sound
    UNION ALL SELECT 'dm_restaurants', update_ts, loaded_at FROM restaurant_documents WHERE sound
    UNION ALL SELECT 'dm_products', ts, loaded_at FROM restaurant_documents WHERE sound
    UNION ALL SELECT 'dm_timestamps', update_ts, loaded_at FROM finished_versions
    UNION ALL SELECT 'dm_orders', ts, loaded_at FROM finished_versions
    UNION ALL SELECT 'fct_deliveries', order_ts, loaded_at FROM delivery_documents WHERE sound
    UNION ALL SELECT 'fct_product_sales', event_ts, loaded_at FROM event_documents
    WHERE sound AND event_type = 'bonus_transaction'
    UNION ALL SELECT unnest(['dm_users', 'dm_restaurants', 'dm_products', 'dm_timestamps',
        'dm_orders', 'fct_deliveries', 'fct_product_sales']), NULL, NULL
)
LEFT JOIN wf_settings USING (entity_name)
