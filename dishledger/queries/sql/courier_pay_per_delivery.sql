SELECT courier_id, settlement_year, settlement_month, orders_count, courier_order_sum,
    sum(greatest(revenue_share * revenue, pay_floor))::DECIMAL(28, 4) AS per_delivery_sum,
    count(*) FILTER (coalesce(revenue_share * revenue, 0) <= pay_floor) AS floor_deliveries,
    (per_delivery_sum - courier_order_sum)::DECIMAL(28, 4) AS extra_pay
FROM tiered_ledger
JOIN paid_deliveries USING (courier_id, settlement_year, settlement_month)
GROUP BY 1, 2, 3, 4, 5
