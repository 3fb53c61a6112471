-- Every staged row, with `doc` null unless its payload is one JSON object.
SELECT *, if(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT', TRY_CAST(payload AS JSON), NULL)
    AS doc
FROM (
    SELECT 'ordersystem_users' AS source_table, * RENAME (object_value AS payload)
    FROM ordersystem_users
    UNION ALL BY NAME
    SELECT 'ordersystem_restaurants' AS source_table, * RENAME (object_value AS payload)
    FROM ordersystem_restaurants
    UNION ALL BY NAME
    SELECT 'ordersystem_orders' AS source_table, * RENAME (object_value AS payload)
    FROM ordersystem_orders
    UNION ALL BY NAME
    SELECT 'bonussystem_events' AS source_table, * RENAME (event_value AS payload)
    FROM bonussystem_events
    UNION ALL BY NAME
    SELECT 'couriers' AS source_table, * RENAME (object_value AS payload) FROM couriers
    UNION ALL BY NAME
    SELECT 'deliveries' AS source_table, * RENAME (object_value AS payload) FROM deliveries
)
