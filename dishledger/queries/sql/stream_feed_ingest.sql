SELECT DISTINCT delivery_id, order_ts, order_id, courier_id, rate, tip_sum
FROM delivery_fields
WHERE sound AND delivery_id IS NOT NULL AND order_ts IS NOT NULL
    AND payload IN (SELECT unnest(records) FROM feed_responses WHERE feed = 'deliveries')
