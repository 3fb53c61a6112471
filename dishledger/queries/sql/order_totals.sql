SELECT order_key, order_status, ts, coalesce(lines, 0) AS line_count, total_sum, bonus_payment_sum,
    coalesce(trips, 0) AS delivery_count, tip_sum, rate_avg
FROM dm_orders
LEFT JOIN (
    SELECT order_key, count(*) AS lines, sum(total_sum)::DECIMAL(24, 2) AS total_sum,
        sum(bonus_payment)::DECIMAL(24, 2) AS bonus_payment_sum
    FROM fct_product_sales GROUP BY order_key
) USING (order_key)
LEFT JOIN (
    SELECT order_key, count(*) AS trips, sum(tip_sum)::DECIMAL(24, 2) AS tip_sum,
        avg(rate) AS rate_avg
    FROM fct_deliveries GROUP BY order_key
) USING (order_key)
