SELECT coalesce(event_ts, loaded_at)::DATE AS event_day, sum(copies)::BIGINT AS rows_in,
    count(*) AS rows_out, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
    coalesce(sum(strlen(event_value)), 0)::BIGINT AS payload_bytes
FROM (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM bonussystem_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) = 1
)
GROUP BY event_day
