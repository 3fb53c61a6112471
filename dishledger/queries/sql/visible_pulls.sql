-- The pages of the pulls that are complete as far as a run sees them.
SELECT * REPLACE (arg_min(city_id, page_no) OVER pull AS city_id)
FROM feed_pages
WHERE fetched_at < :fetched_before
WINDOW pull AS (PARTITION BY feed, pull_id)
QUALIFY min(page_no) OVER pull = 0 AND max(page_no) OVER pull = count(*) OVER pull - 1
    AND arg_max(len(records), page_no) OVER pull = 0
