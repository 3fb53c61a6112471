SELECT delivery_id, order_ts, order_ts::DATE AS load_day, fetched_at AS loaded_at,
    payload AS object_value, address, rate
FROM page_records
SEMI JOIN complete_pulls USING (feed, pull_id)
JOIN delivery_fields USING (payload)
WHERE feed = 'deliveries' AND delivery_id IS NOT NULL AND order_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY delivery_id ORDER BY fetched_at DESC, pull_id DESC, page_no DESC, place DESC) = 1
