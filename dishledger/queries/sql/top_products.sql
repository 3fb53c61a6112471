SELECT *,
    row_number() OVER (PARTITION BY restaurant_id, month_start ORDER BY revenue DESC, product_id)
        ::INTEGER AS sales_rank,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY restaurant_id, month_start), 0)::DOUBLE
        AS revenue_share
FROM (
    SELECT restaurant_id, date_trunc('month', ts)::DATE AS month_start, product_id, product_name,
        coalesce(sum(count), 0)::BIGINT AS units,
            coalesce(sum(total_sum), 0)::DECIMAL(24, 2) AS revenue
    FROM closed_sales
    JOIN dm_products USING (restaurant_id, product_id)
    GROUP BY ALL
)
QUALIFY sales_rank <= 5
