SELECT months.* EXCLUDE (tips), (0.25 * orders_total_sum)::DECIMAL(28, 4) AS order_processing_fee,
    greatest(revenue_share * orders_total_sum, pay_floor)::DECIMAL(28, 4) AS courier_order_sum,
    tips AS courier_tips_sum,
        (courier_order_sum + 0.95 * tips)::DECIMAL(28, 4) AS courier_reward_sum
FROM (
    SELECT courier_id, courier_name, settlement_year, settlement_month, count(*) AS orders_count,
        sum(revenue)::DECIMAL(24, 2) AS orders_total_sum, avg(rate) AS rate_avg,
        sum(tip_sum)::DECIMAL(24, 2) AS tips
    FROM paid_deliveries
    JOIN dm_couriers USING (courier_id)
    GROUP BY ALL
) months
JOIN pay_tiers ON coalesce(rate_avg, 5) >= from_rating AND coalesce(rate_avg, 5) < to_rating
