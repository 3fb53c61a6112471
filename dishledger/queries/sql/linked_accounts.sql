WITH RECURSIVE used AS (
    SELECT *, count(*) OVER (PARTITION BY user_id)::INTEGER AS address_count
    FROM (
        SELECT DISTINCT user_id, lower(trim(address, ' ')) AS place
        FROM first_delivery_records JOIN dm_orders ON order_key = order_id
        WHERE place != ''
    )
    QUALIFY address_count <= 10
),
reached AS (
    SELECT user_id AS origin, user_id FROM used
    UNION
    SELECT origin, b.user_id
    FROM reached JOIN used a USING (user_id) JOIN used b USING (place)
    WHERE origin < b.user_id
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    address_count
FROM reached JOIN used USING (user_id)
GROUP BY user_id, address_count
