SELECT DISTINCT event_id, loaded_at, line_no, event_ts, order_key, product_id,
    count, price, total_sum, bonus_payment, bonus_grant
FROM event_documents
JOIN event_items USING (event_id, loaded_at)
WHERE sound AND event_type = 'bonus_transaction'
