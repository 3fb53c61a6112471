SELECT pull_id, page_no, place, sound,
    if(sound, COLUMNS(['delivery_id', 'order_id', 'courier_id', 'order_ts', 'rate', 'tip_sum']),
        NULL)
FROM page_records
JOIN delivery_fields USING (payload)
WHERE feed = 'deliveries'
