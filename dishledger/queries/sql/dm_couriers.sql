SELECT md5(length(courier_id) || ':' || courier_id) AS id, courier_id, courier_name
FROM courier_documents
WHERE sound AND courier_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY courier_id ORDER BY loaded_at DESC, courier_name DESC NULLS LAST) = 1
