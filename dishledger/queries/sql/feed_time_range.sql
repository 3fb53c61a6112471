SELECT delivery_id, order_ts,
    row_number() OVER (ORDER BY order_ts, delivery_id) - 1 AS list_position,
    list_position // 50 AS page_no
FROM ingest_deliveries_day
WHERE order_ts >= TIMESTAMP '2024-07-03' AND order_ts < TIMESTAMP '2024-07-08'
