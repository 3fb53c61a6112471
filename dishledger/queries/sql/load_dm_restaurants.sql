WITH saved AS (:saved),
taken AS (
    SELECT object_id AS restaurant_id, restaurant_name, update_ts,
        min(update_ts) OVER (PARTITION BY object_id) AS active_from
    FROM restaurant_documents
    WHERE sound AND object_id IS NOT NULL AND loaded_at < :cutoff
        AND update_ts > :cursor
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, row_id DESC) = 1
)
SELECT restaurant_id,
    if(n.restaurant_id IS NULL, o.restaurant_name, n.restaurant_name) AS restaurant_name,
    coalesce(o.active_from, n.active_from) AS active_from, TIMESTAMP '2099-12-31' AS active_to,
    CASE WHEN n.restaurant_id IS NULL THEN 'kept' WHEN o.restaurant_id IS NULL THEN 'inserted'
        ELSE 'updated' END AS action,
    coalesce(max(n.update_ts) OVER (), (FROM saved)) AS cursor_ts
FROM load_dm_restaurants__before o
FULL JOIN taken n USING (restaurant_id)
