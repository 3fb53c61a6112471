-- The typed fields of every distinct delivery record, staged or fetched.
SELECT payload, doc ->> 'delivery_id' AS delivery_id, doc ->> 'order_id' AS order_id,
    doc ->> 'courier_id' AS courier_id, doc ->> 'address' AS address,
    doc ->> 'order_ts' AS order_text, as_time(order_text) AS order_ts,
    doc ->> 'delivery_ts' AS delivery_text, as_time(delivery_text) AS delivery_ts,
    doc ->> 'rate' AS rate_text, as_int(rate_text) AS rate,
    doc ->> 'tip_sum' AS tip_text, as_money(tip_text) AS tip_sum,
    coalesce(json_type(doc) = 'OBJECT', false)
        AND (order_text IS NULL OR order_ts IS NOT NULL)
        AND (rate_text IS NULL OR rate IS NOT NULL)
        AND (tip_text IS NULL OR tip_sum IS NOT NULL) AS sound
FROM (
    SELECT payload, TRY_CAST(payload AS JSON) AS doc
    FROM (
        SELECT object_value AS payload FROM deliveries
        UNION
        SELECT unnest(records) FROM feed_responses WHERE feed = 'deliveries'
    )
)
