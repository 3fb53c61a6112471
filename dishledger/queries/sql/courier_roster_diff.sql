SELECT courier_id, s.courier_name AS stored_name, r.courier_name AS roster_name,
    CASE WHEN s.courier_id IS NULL THEN 'new' WHEN r.courier_id IS NULL THEN 'gone'
        ELSE 'renamed' END
        AS change
FROM dm_couriers s
FULL JOIN ingest_couriers_snapshot r USING (courier_id)
WHERE change != 'renamed' OR stored_name IS DISTINCT FROM roster_name
