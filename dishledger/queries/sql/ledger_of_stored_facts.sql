WITH months AS (
    SELECT courier_id, courier_name, year(ts)::INTEGER AS settlement_year,
        month(ts)::INTEGER AS settlement_month, count(*) AS trips, avg(rate) AS rating,
        sum(revenue)::DECIMAL(24, 2) AS revenue, sum(tip_sum)::DECIMAL(24, 2) AS tips
    FROM load_fct_deliveries__now
    JOIN load_dm_orders__now USING (order_key)
    JOIN load_dm_couriers__now USING (courier_id)
    LEFT JOIN (
        SELECT order_key, sum(total_sum) AS revenue FROM load_fct_product_sales__now GROUP BY ALL
    ) USING (order_key)
    WHERE order_status = 'CLOSED'
    GROUP BY ALL
)
SELECT courier_id, courier_name, settlement_year, settlement_month, trips AS orders_count,
    revenue AS orders_total_sum, rating AS rate_avg,
    (0.25 * revenue)::DECIMAL(28, 4) AS order_processing_fee,
    greatest(revenue_share * revenue, pay_floor)::DECIMAL(28, 4) AS courier_order_sum,
    tips AS courier_tips_sum,
    (courier_order_sum + 0.95 * tips)::DECIMAL(28, 4) AS courier_reward_sum
FROM months
JOIN pay_tiers ON coalesce(rating, 5) >= from_rating AND coalesce(rating, 5) < to_rating
