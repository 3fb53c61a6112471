WITH saved AS (:saved),
taken AS (
    SELECT * FROM listed_products
    SEMI JOIN load_dm_restaurants__now USING (restaurant_id)
    WHERE loaded_at < :cutoff AND active_from > :cursor
    QUALIFY row_number() OVER (
        PARTITION BY restaurant_id, product_id ORDER BY active_from DESC, row_id DESC, place DESC)
            = 1
)
SELECT restaurant_id, product_id,
    if(n.product_id IS NULL, o.product_name, n.product_name) AS product_name,
    if(n.product_id IS NULL, o.product_price, n.product_price) AS product_price,
    coalesce(n.active_from, o.active_from) AS active_from, TIMESTAMP '2099-12-31' AS active_to,
    CASE WHEN n.product_id IS NULL THEN 'kept' WHEN o.product_id IS NULL THEN 'inserted'
        ELSE 'updated' END AS action,
    coalesce(max(n.active_from) OVER (), (FROM saved)) AS cursor_ts
FROM load_dm_products__before o
FULL JOIN taken n USING (restaurant_id, product_id)
