-- The rosters of this run and of all before it.
SELECT courier_id, courier_name, loaded_at FROM load_ingest_couriers_snapshot__before
UNION
SELECT payload::JSON ->> '_id' AS courier_id, payload::JSON ->> 'name', fetched_at
FROM page_records
SEMI JOIN (
    FROM visible_pulls__now
    WHERE feed = 'couriers'
    QUALIFY pull_id = max(pull_id) OVER (PARTITION BY city_id)
) USING (feed, pull_id, page_no)
WHERE courier_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY courier_id ORDER BY pull_id DESC, page_no DESC, place DESC) = 1
