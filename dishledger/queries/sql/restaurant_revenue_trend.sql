WITH calendar AS (
    SELECT restaurant_id,
        unnest(generate_series(min(settlement_date), max(settlement_date), INTERVAL 1 DAY))::DATE
            AS settlement_date
    FROM settlement_report
    GROUP BY restaurant_id
),
days AS (
    SELECT restaurant_id, settlement_date, coalesce(orders_total_sum, 0)::DECIMAL(24, 2) AS revenue,
        sum(revenue) OVER (PARTITION BY restaurant_id ORDER BY settlement_date ROWS 6 PRECEDING)
            ::DECIMAL(24, 2) AS revenue_7d,
        sum(revenue) OVER (
            PARTITION BY restaurant_id, date_trunc('month', settlement_date)
            ORDER BY settlement_date
        )::DECIMAL(24, 2) AS month_to_date
    FROM calendar
    LEFT JOIN settlement_report USING (restaurant_id, settlement_date)
)
SELECT d.*, d.revenue_7d::DOUBLE / nullif(e.revenue_7d, 0)::DOUBLE AS weekly_ratio
FROM days d
LEFT JOIN days e ON e.restaurant_id = d.restaurant_id AND e.settlement_date = d.settlement_date - 7
