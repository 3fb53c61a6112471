SELECT restaurant_id, restaurant_name, ts::DATE AS settlement_date,
    count(DISTINCT order_key) AS orders_count,
    sum(total_sum)::DECIMAL(24, 2) AS orders_total_sum,
    sum(bonus_payment)::DECIMAL(24, 2) AS orders_bonus_payment_sum,
    sum(bonus_grant)::DECIMAL(24, 2) AS orders_bonus_granted_sum,
    (0.25 * orders_total_sum)::DECIMAL(28, 4) AS order_processing_fee,
    (orders_total_sum - order_processing_fee - orders_bonus_payment_sum)::DECIMAL(28, 4)
        AS restaurant_reward_sum
FROM closed_sales
JOIN dm_restaurants USING (restaurant_id)
GROUP BY 1, 2, 3
