WITH marked AS (
    SELECT *, order_ts > lag(order_ts) OVER (PARTITION BY courier_id ORDER BY order_ts)
        + INTERVAL 2 HOURS AS after_pause
    FROM first_delivery_records
    WHERE courier_id IS NOT NULL
)
SELECT courier_id, min(order_ts) AS shift_start, max(order_ts) AS shift_end,
    count(*) AS delivery_count, sum(tip_sum)::DECIMAL(24, 2) AS tip_sum, avg(rate) AS rate_avg
FROM (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY courier_id ORDER BY order_ts) AS shift
    FROM marked
)
GROUP BY courier_id, shift
