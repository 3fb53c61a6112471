SELECT entity_name, cursor_ts, count(pending_ts) AS pending_rows, min(pending_ts) AS oldest_ts,
    max(pending_ts) AS newest_ts, pending_rows > 0 AS has_work
FROM (SELECT *, if(cursor_ts IS NULL OR row_ts > cursor_ts, row_ts, NULL) AS pending_ts
    FROM cursor_candidates)
GROUP BY entity_name, cursor_ts
