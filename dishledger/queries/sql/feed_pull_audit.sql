SELECT feed, pull_id, responses, failed_responses, coalesce(len(numbers), 0) AS page_count,
    coalesce(all_records, 0)::BIGINT AS record_count, list_length IS NOT NULL AS complete,
    if(complete, NULL, list_min(list_filter(
        range(page_count + 1), lambda n: NOT list_contains(coalesce(numbers, []), n))))::INTEGER
        AS resume_page_no
FROM (
    SELECT feed, pull_id, count(*) AS responses, count(*) - count(records) AS failed_responses
    FROM feed_responses GROUP BY ALL
)
LEFT JOIN (
    SELECT feed, pull_id, list(page_no) AS numbers, sum(len(records)) AS all_records
    FROM feed_pages GROUP BY ALL
) USING (feed, pull_id)
LEFT JOIN complete_pulls USING (feed, pull_id)
