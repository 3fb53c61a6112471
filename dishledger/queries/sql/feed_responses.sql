-- The distinct responses of both feeds; `records` is null unless the response is good.
SELECT *,
    if(http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY',
        list_transform(json_extract(TRY_CAST(body AS JSON), '$[*]'), lambda r: r::VARCHAR), NULL)
        AS records
FROM (
    SELECT DISTINCT 'deliveries' AS feed, * FROM delivery_pages
    UNION ALL BY NAME
    SELECT DISTINCT 'couriers' AS feed, * FROM courier_pages
)
