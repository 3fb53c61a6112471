SELECT courier_id, loaded_at, payload, doc, doc ->> 'name' AS courier_name, doc IS NOT NULL AS sound
FROM staged_payloads
WHERE source_table = 'couriers'
