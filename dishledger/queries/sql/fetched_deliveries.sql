-- The sound deliveries that a run stages from the feed.
SELECT fetched_at AS loaded_at, delivery_fields.*
FROM page_records
SEMI JOIN visible_pulls__now USING (feed, pull_id, page_no)
JOIN delivery_fields USING (payload)
WHERE feed = 'deliveries' AND delivery_id IS NOT NULL AND order_ts IS NOT NULL
QUALIFY sound AND order_ts::DATE <= :last_day AND row_number() OVER (
    PARTITION BY delivery_id ORDER BY fetched_at DESC, pull_id DESC, page_no DESC, place DESC) = 1
