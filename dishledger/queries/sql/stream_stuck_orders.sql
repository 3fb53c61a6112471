SELECT order_key, min(ts) FILTER (order_status = 'OPEN') AS opened_ts,
    min(ts) FILTER (order_status IN ('CLOSED', 'CANCELLED')) AS finished_ts,
    if(finished_ts IS NULL, 'still_open', 'finished_late') AS state
FROM order_documents
WHERE sound AND order_key IS NOT NULL AND ts IS NOT NULL
GROUP BY order_key
QUALIFY coalesce(finished_ts, max(max(ts)) OVER ()) > opened_ts + INTERVAL 2 HOURS
