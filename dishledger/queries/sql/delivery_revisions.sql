SELECT delivery_id, f.courier_id, f.rate AS first_rate, l.rate AS latest_rate,
    f.tip_sum AS first_tip, l.tip_sum AS latest_tip,
    (0.95 * (coalesce(l.tip_sum, 0) - coalesce(f.tip_sum, 0)))::DECIMAL(28, 4) AS reward_adjustment
FROM first_delivery_records f
JOIN usable_deliveries l USING (delivery_id)
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY l.loaded_at DESC, l.payload DESC) = 1
    AND (first_rate IS DISTINCT FROM latest_rate OR first_tip IS DISTINCT FROM latest_tip)
