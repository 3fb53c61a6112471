SELECT product_id, restaurant_count, restaurant_ids, count(DISTINCT order_key) AS orders_count,
    coalesce(sum(total_sum), 0)::DECIMAL(24, 2) AS booked_sum,
    coalesce(sum(total_sum) FILTER (restaurant_id != restaurant_ids[1]), 0)::DECIMAL(24, 2)
        AS overcounted_sum
FROM (
    SELECT product_id, count(*) AS restaurant_count,
        list_sort(list(restaurant_id)) AS restaurant_ids
    FROM dm_products GROUP BY product_id HAVING count(*) > 1
)
LEFT JOIN closed_sales USING (product_id)
GROUP BY product_id, restaurant_count, restaurant_ids
