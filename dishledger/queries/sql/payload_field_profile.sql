SELECT source_table, date_trunc('month', loaded_at)::DATE AS load_month, field,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'number' WHEN 'BIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(kind) END AS json_type,
    count(*) AS row_count, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (
    SELECT source_table, loaded_at, unnest(json_keys(doc)) AS field,
        unnest(json_type(doc, '$.*')) AS kind
    FROM staged_payloads
)
GROUP BY ALL
