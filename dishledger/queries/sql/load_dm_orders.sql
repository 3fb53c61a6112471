WITH saved AS (:saved),
fresh AS (
    SELECT * FROM finished_versions
    SEMI JOIN load_dm_users__now USING (user_id)
    SEMI JOIN load_dm_restaurants__now USING (restaurant_id)
    SEMI JOIN load_dm_timestamps__now USING (ts)
    ANTI JOIN load_dm_orders__before USING (order_key)
    WHERE order_key IS NOT NULL AND loaded_at < :cutoff AND ts > :cursor
    QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY ts, row_id) = 1
)
SELECT order_key, order_status, user_id, restaurant_id, ts, action,
    coalesce((SELECT max(ts) FROM fresh), (FROM saved)) AS cursor_ts
FROM (
    SELECT * REPLACE ('kept' AS action) FROM load_dm_orders__before
    UNION ALL BY NAME
    SELECT *, 'inserted' AS action FROM fresh
)
