WITH trips AS (
    SELECT order_id AS order_key, 'CLOSED' AS order_status, rate,
        if(delivery_ts >= order_ts, (epoch_us(delivery_ts) - epoch_us(order_ts)) // 1000000, NULL)
            AS seconds
    FROM first_delivery_records
)
SELECT restaurant_id, date_trunc('week', ts)::DATE AS week_start,
    count(DISTINCT order_key) AS orders_count,
    count(DISTINCT order_key) FILTER (order_status = 'CANCELLED') / orders_count AS cancelled_share,
    count(seconds) AS timed_deliveries,
    list(seconds ORDER BY seconds NULLS LAST)[(timed_deliveries + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds NULLS LAST)[(9 * timed_deliveries + 9) // 10] AS p90_seconds,
    avg(rate) AS rate_avg
FROM dm_orders
LEFT JOIN trips USING (order_key, order_status)
GROUP BY restaurant_id, week_start
