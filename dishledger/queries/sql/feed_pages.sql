SELECT * FROM feed_responses
WHERE records IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, pull_id, page_no ORDER BY fetched_at, body, city_id)
    = 1
