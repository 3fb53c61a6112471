SELECT *, payload::JSON ->> '_id' AS courier_id, payload::JSON ->> 'name' AS courier_name,
    row_number() OVER (PARTITION BY pull_id ORDER BY page_no, place) - 1 AS list_position
FROM page_records
JOIN complete_pulls USING (feed, pull_id)
WHERE feed = 'couriers'
