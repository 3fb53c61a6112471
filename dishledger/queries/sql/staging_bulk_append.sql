SELECT coalesce(strftime(envelope_ts, '%Y-%m-%d'), 'unknown') AS order_day,
    count(*) FILTER (is_old) AS rows_before, count(*) FILTER (NOT is_old) AS rows_appended,
    count(*) AS rows_after, count(DISTINCT delivery_id) FILTER (sound) AS distinct_deliveries
FROM (
    SELECT true AS is_old, d.order_ts AS envelope_ts, delivery_id, sound
    FROM deliveries d JOIN delivery_fields ON payload = object_value
    UNION ALL
    SELECT false, order_ts, delivery_id, sound
    FROM page_records
    SEMI JOIN complete_pulls USING (feed, pull_id)
    JOIN delivery_fields USING (payload)
    WHERE feed = 'deliveries'
)
GROUP BY order_day
