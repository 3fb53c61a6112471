SELECT loaded_at, doc, delivery_fields.*
FROM staged_payloads
JOIN delivery_fields USING (payload)
WHERE source_table = 'deliveries'
