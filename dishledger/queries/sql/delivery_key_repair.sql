SELECT delivery_id, coalesce(d.order_key, o.order_key) AS order_key,
    coalesce(d.courier_id, c.courier_id) AS courier_id,
    (d.order_key IS NULL AND o.id IS NOT NULL)::INTEGER
        + (d.courier_id IS NULL AND c.id IS NOT NULL)::INTEGER AS keys_filled,
    coalesce(d.order_key, o.order_key) IS NOT NULL
        AND coalesce(d.courier_id, c.courier_id) IS NOT NULL AS resolved
FROM load_fct_deliveries__run2 d
LEFT JOIN dm_orders o ON o.order_key = recorded_order_id
LEFT JOIN dm_couriers c ON c.courier_id = recorded_courier_id
WHERE d.order_key IS NULL OR d.courier_id IS NULL
