SELECT * FROM delivery_documents WHERE sound AND delivery_id IS NOT NULL AND order_ts IS NOT NULL
