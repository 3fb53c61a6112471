SELECT * FROM order_documents WHERE sound AND order_status IN ('CLOSED', 'CANCELLED')
