WITH saved AS (
    SELECT max(as_time(start_text))
    FROM (SELECT *, TRY_CAST(settings AS JSON) ->> 'next_load_ts' AS start_text FROM wf_settings)
    WHERE entity_name = 'deliveries'
)
SELECT delivery_id, order_ts, max(order_ts) OVER () AS last_order_ts,
    strftime(last_order_ts + INTERVAL 1 SECOND, '%Y-%m-%d %H:%M:%S') AS next_load_ts
FROM ingest_deliveries_day
WHERE order_ts >= coalesce((FROM saved), TIMESTAMP '2022-01-01')
    OR order_ts >= (FROM saved) - INTERVAL 1 SECOND
        AND delivery_id NOT IN (
            SELECT delivery_id FROM delivery_documents WHERE sound AND delivery_id IS NOT NULL)
