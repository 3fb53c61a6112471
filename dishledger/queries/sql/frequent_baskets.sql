WITH RECURSIVE shops AS (
    SELECT restaurant_id, count(DISTINCT order_key) AS all_baskets FROM closed_sales GROUP BY ALL
),
held AS (
    SELECT restaurant_id, order_key, [product_id] AS items, all_baskets
    FROM closed_sales JOIN shops USING (restaurant_id)
    UNION ALL
    SELECT restaurant_id, order_key, list_append(items, product_id), all_baskets
    FROM held JOIN closed_sales USING (restaurant_id, order_key)
    WHERE product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY restaurant_id, items, product_id)
        >= greatest(5, 0.02 * all_baskets)
)
SELECT restaurant_id, array_to_string(items, ',') AS product_ids, len(items)::INTEGER AS set_size,
    count(*) AS basket_count, basket_count / all_baskets AS support
FROM held
WHERE len(items) > 1
GROUP BY restaurant_id, items, all_baskets
