SELECT event_id, event_ts, event_type, loaded_at, payload, doc, doc ->> 'order_id' AS order_key,
    doc IS NOT NULL AND coalesce(json_type(doc, 'product_payments'), 'NULL') IN ('NULL', 'ARRAY')
        AND coalesce(all_fit, true) AS sound
FROM staged_payloads
LEFT JOIN (
    SELECT event_id, loaded_at, bool_and(fits) AS all_fit FROM event_items GROUP BY ALL
) USING (event_id, loaded_at)
WHERE source_table = 'bonussystem_events'
