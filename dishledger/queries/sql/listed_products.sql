SELECT document_id AS restaurant_id, product_id, product_name, product_price,
    ts AS active_from, TIMESTAMP '2099-12-31' AS active_to, row_id, place, loaded_at
FROM restaurant_documents
JOIN menu_items USING (row_id)
WHERE sound AND ts IS NOT NULL AND product_id IS NOT NULL
