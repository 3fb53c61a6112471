SELECT delivery_id, order_key, c.courier_id, rate, tip_sum
FROM first_delivery_records r
LEFT JOIN dm_orders ON order_key = order_id
LEFT JOIN dm_couriers c ON c.courier_id = r.courier_id
