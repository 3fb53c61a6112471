WITH paged AS (
    SELECT *,
        (row_number() OVER (PARTITION BY city_id ORDER BY courier_id) - 1) // 20 * 20 AS page_offset
    FROM ingest_couriers_snapshot
)
SELECT city_id, page_offset, count(*)::INTEGER AS record_count,
    min(courier_id) AS first_id, max(courier_id) AS last_id
FROM paged GROUP BY ALL
UNION ALL
SELECT city_id, max(page_offset) + 20, 0, NULL, NULL FROM paged GROUP BY city_id
