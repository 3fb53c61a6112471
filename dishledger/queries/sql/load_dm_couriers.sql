SELECT courier_id, n.courier_name, o.courier_name AS previous_name,
    CASE WHEN o.courier_id IS NULL THEN 'inserted'
        WHEN o.courier_name IS DISTINCT FROM n.courier_name THEN 'updated' ELSE 'kept' END AS action
FROM (
    FROM courier_documents WHERE sound
    UNION ALL BY NAME
    FROM load_ingest_couriers_snapshot__now
) n
LEFT JOIN load_dm_couriers__before o USING (courier_id)
WHERE courier_id IS NOT NULL AND loaded_at < :cutoff
QUALIFY row_number() OVER (
    PARTITION BY courier_id ORDER BY loaded_at DESC, n.courier_name DESC NULLS LAST) = 1
