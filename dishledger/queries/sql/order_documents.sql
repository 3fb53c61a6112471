SELECT row_id, update_ts, loaded_at, payload, doc,
    doc ->> '_id' AS order_key, doc ->> 'final_status' AS order_status,
    doc ->> '$.user.id' AS user_id, doc ->> '$.restaurant.id' AS restaurant_id,
    doc ->> 'update_ts' AS ts_text, as_time(ts_text) AS ts,
    doc ->> 'cost' AS cost_text, as_money(cost_text) AS cost,
    doc IS NOT NULL AND (ts_text IS NULL OR ts IS NOT NULL) AS sound
FROM staged_payloads
WHERE source_table = 'ordersystem_orders'
