SELECT order_key, closed_ts, count(DISTINCT delivery_id) AS delivery_count,
    min(order_ts) AS first_order_ts, delivery_count > 0 AS matched
FROM (
    SELECT order_key, min(ts) AS closed_ts FROM finished_versions
    WHERE order_status = 'CLOSED' AND order_key IS NOT NULL AND ts IS NOT NULL
    GROUP BY order_key
)
LEFT JOIN usable_deliveries
    ON order_id = order_key AND order_ts BETWEEN closed_ts - INTERVAL 24 HOURS AND closed_ts
GROUP BY order_key, closed_ts
