WITH saved AS (:saved),
taken AS (
    SELECT * FROM (FROM usable_deliveries UNION ALL BY NAME FROM fetched_deliveries__now)
    WHERE loaded_at < :cutoff AND order_ts > :cursor
)
SELECT * REPLACE (coalesce((SELECT max(order_ts) FROM taken), (FROM saved)) AS cursor_ts)
FROM (
    SELECT * REPLACE ('kept' AS action) FROM load_fct_deliveries__before
    UNION ALL BY NAME
    SELECT delivery_id, order_key, c.courier_id, rate, tip_sum, 'inserted' AS action,
        order_id AS recorded_order_id, taken.courier_id AS recorded_courier_id
    FROM taken
    ANTI JOIN load_fct_deliveries__before USING (delivery_id)
    LEFT JOIN load_dm_orders__now ON order_key = order_id
    LEFT JOIN load_dm_couriers__now c ON c.courier_id = taken.courier_id
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY loaded_at, payload) = 1
)
