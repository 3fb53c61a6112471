SELECT source_table, row_id, key_differs, update_ts IS DISTINCT FROM ts AS time_differs,
    update_ts AS envelope_ts, ts AS payload_ts, epoch_us(update_ts) - epoch_us(ts) AS drift_micros
FROM (
    SELECT 'ordersystem_restaurants' AS source_table, row_id, update_ts, ts, sound,
        object_id IS DISTINCT FROM document_id AS key_differs
    FROM restaurant_documents
    UNION ALL
    SELECT 'ordersystem_orders', row_id, update_ts, ts, sound, false FROM order_documents
)
WHERE sound AND (key_differs OR time_differs)
