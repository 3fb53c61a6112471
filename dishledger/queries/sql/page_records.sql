SELECT feed, pull_id, page_no, fetched_at, unnest(records) AS payload,
    unnest(range(len(records)))::INTEGER AS place
FROM feed_pages
