SELECT 'ordersystem_users' AS source_table, loaded_at, payload, doc, sound FROM user_documents
UNION ALL SELECT 'ordersystem_restaurants', loaded_at, payload, doc, sound FROM restaurant_documents
UNION ALL SELECT 'ordersystem_orders', loaded_at, payload, doc, sound FROM order_documents
UNION ALL SELECT 'bonussystem_events', loaded_at, payload, doc, sound FROM event_documents
UNION ALL SELECT 'couriers', loaded_at, payload, doc, sound FROM courier_documents
UNION ALL SELECT 'deliveries', loaded_at, payload, doc, sound FROM delivery_documents
