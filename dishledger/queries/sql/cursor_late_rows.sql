SELECT entity_name,
    ((epoch_us(cursor_ts) - epoch_us(row_ts)) // 86400000000)::INTEGER AS days_behind,
    count(*) AS late_rows, count(*) FILTER (row_ts = cursor_ts) AS at_cursor_rows,
    max(loaded_at) AS last_loaded_at
FROM cursor_candidates
WHERE row_ts <= cursor_ts AND loaded_at > cursor_ts
GROUP BY ALL
