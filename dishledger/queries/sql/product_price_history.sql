WITH menus AS (
    SELECT row_id, row_number() OVER in_order AS version, lead(ts) OVER in_order AS next_ts
    FROM (
        SELECT document_id, ts, max(row_id) AS row_id FROM restaurant_documents
        WHERE sound AND ts IS NOT NULL AND menu_type = 'ARRAY'
            AND document_id IN (SELECT restaurant_id FROM dm_restaurants)
        GROUP BY ALL
    )
    WINDOW in_order AS (PARTITION BY document_id ORDER BY ts)
),
entries AS (
    SELECT * FROM listed_products JOIN menus USING (row_id)
    QUALIFY row_number() OVER (PARTITION BY row_id, product_id ORDER BY place DESC) = 1
)
SELECT restaurant_id, product_id, min(active_from) AS active_from,
    if(bool_or(next_ts IS NULL), TIMESTAMP '2099-12-31', max(next_ts)) AS active_to,
    product_price, bool_or(next_ts IS NULL) AS is_current
FROM (
    SELECT *, version - row_number() OVER (
        PARTITION BY restaurant_id, product_id, product_price ORDER BY version) AS island
    FROM entries
)
GROUP BY restaurant_id, product_id, product_price, island
