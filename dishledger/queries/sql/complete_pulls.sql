SELECT feed, pull_id, arg_min(city_id, page_no) AS city_id, sum(len(records))::BIGINT AS list_length
FROM feed_pages
GROUP BY feed, pull_id
HAVING min(page_no) = 0 AND max(page_no) = count(*) - 1 AND arg_max(len(records), page_no) = 0
