WITH placed AS (
    SELECT user_id, revenue, date_trunc('week', ts)::DATE AS order_week,
        min(order_week) OVER (PARTITION BY user_id) AS cohort_week
    FROM dm_orders
    LEFT JOIN revenue_by_order USING (order_key)
    WHERE order_status = 'CLOSED'
)
SELECT cohort_week, ((order_week - cohort_week) // 7)::INTEGER AS weeks_since, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention,
    count(*) AS orders_count, coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue
FROM placed
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM placed GROUP BY ALL)
    USING (cohort_week)
GROUP BY 1, 2, 3
