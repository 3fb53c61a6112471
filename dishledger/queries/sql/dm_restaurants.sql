SELECT md5(length(object_id) || ':' || object_id) AS id, object_id AS restaurant_id,
    restaurant_name,
    min(update_ts) OVER (PARTITION BY object_id) AS active_from, TIMESTAMP '2099-12-31' AS active_to
FROM restaurant_documents
WHERE sound AND object_id IS NOT NULL AND update_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, row_id DESC) = 1
