SELECT order_key, o.order_status AS stored_status, o.ts AS stored_ts,
    v.order_status AS latest_status, v.ts AS latest_ts,
    coalesce(if(v.order_status = 'CANCELLED', -revenue, revenue), 0)::DECIMAL(24, 2)
        AS revenue_adjustment
FROM dm_orders o
JOIN finished_versions v USING (order_key)
LEFT JOIN revenue_by_order USING (order_key)
WHERE v.ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY v.ts DESC, row_id DESC) = 1
    AND latest_status != stored_status
