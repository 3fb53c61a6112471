SELECT settlement_year, settlement_month,
    coalesce(sum(COLUMNS('_revenue$')), 0)::DECIMAL(24, 2),
    coalesce(sum(fee), 0)::DECIMAL(28, 4) AS fee_sum,
    coalesce(sum(pay), 0)::DECIMAL(28, 4) AS courier_pay_sum,
    (fee_sum - courier_pay_sum)::DECIMAL(28, 4) AS platform_margin
FROM (
    SELECT year(settlement_date)::INTEGER AS settlement_year,
        month(settlement_date)::INTEGER AS settlement_month,
        orders_total_sum AS settlement_revenue, order_processing_fee AS fee
    FROM settlement_report
    UNION ALL BY NAME
    SELECT year(ts)::INTEGER AS settlement_year, month(ts)::INTEGER AS settlement_month,
        if(trips IS NULL, total_sum, 0) AS undelivered_revenue,
        total_sum * (trips - 1)::INTEGER AS repeated_revenue
    FROM closed_sales
    LEFT JOIN (SELECT order_key, count(*) AS trips FROM paid_deliveries GROUP BY ALL)
        USING (order_key)
    UNION ALL BY NAME
    SELECT settlement_year, settlement_month, orders_total_sum AS ledger_revenue,
        courier_order_sum AS pay
    FROM courier_ledger
)
GROUP BY settlement_year, settlement_month
