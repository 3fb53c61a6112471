SELECT row_id, place, item ->> '_id' AS product_id, item ->> 'name' AS product_name,
    item ->> 'price' AS price_text, as_money(price_text) AS product_price,
    json_type(item) = 'OBJECT' AND (price_text IS NULL OR product_price IS NOT NULL) AS fits
FROM (
    SELECT row_id, unnest(items) AS item, unnest(range(len(items))) AS place
    FROM (SELECT *, json_extract(doc, '$.menu[*]') AS items FROM staged_payloads)
    WHERE source_table = 'ordersystem_restaurants'
)
