WITH saved AS (:saved),
fresh AS (
    SELECT ts FROM finished_versions
    WHERE ts IS NOT NULL AND loaded_at < :cutoff AND update_ts > :cursor
    EXCEPT
    SELECT ts FROM load_dm_timestamps__before
)
SELECT ts, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, action,
    coalesce((SELECT max(ts) FROM fresh), (FROM saved)) AS cursor_ts
FROM (
    SELECT ts, 'kept' AS action FROM load_dm_timestamps__before
    UNION ALL
    SELECT ts, 'inserted' FROM fresh
)
