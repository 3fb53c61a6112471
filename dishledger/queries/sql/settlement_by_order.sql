SELECT *, (0.25 * total_sum)::DECIMAL(28, 4) AS order_processing_fee,
    (0.75 * total_sum - bonus_payment_sum)::DECIMAL(28, 4) AS restaurant_reward_sum
FROM (
    SELECT restaurant_id, order_key, ts::DATE AS settlement_date, count(*) AS line_count,
        sum(total_sum)::DECIMAL(24, 2) AS total_sum,
        sum(bonus_payment)::DECIMAL(24, 2) AS bonus_payment_sum,
        sum(bonus_grant)::DECIMAL(24, 2) AS bonus_granted_sum
    FROM closed_sales
    GROUP BY ALL
)
