SELECT courier_id, year(ts)::INTEGER AS settlement_year, month(ts)::INTEGER AS settlement_month,
    order_key, restaurant_id, rate, tip_sum, revenue
FROM fct_deliveries
JOIN dm_orders USING (order_key)
LEFT JOIN revenue_by_order USING (order_key)
WHERE order_status = 'CLOSED' AND courier_id IS NOT NULL
