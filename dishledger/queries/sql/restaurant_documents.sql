SELECT row_id, object_id, update_ts, loaded_at, payload, doc,
    doc ->> '_id' AS document_id, doc ->> 'name' AS restaurant_name,
    doc ->> 'update_ts' AS ts_text, as_time(ts_text) AS ts,
    coalesce(json_type(doc, 'menu'), 'NULL') AS menu_type,
    doc IS NOT NULL AND (ts_text IS NULL OR ts IS NOT NULL) AND menu_type IN ('NULL', 'ARRAY')
        AND row_id NOT IN (SELECT row_id FROM menu_items WHERE NOT fits) AS sound
FROM staged_payloads
WHERE source_table = 'ordersystem_restaurants'
