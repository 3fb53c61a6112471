SELECT event_id, loaded_at, line_no::INTEGER AS line_no, item ->> 'product_id' AS product_id,
    item ->> 'quantity' AS count_text, as_int(count_text) AS count,
    item ->> 'price' AS price_text, as_money(price_text) AS price,
    item ->> 'bonus_payment' AS payment_text, as_money(payment_text) AS bonus_payment,
    item ->> 'bonus_grant' AS grant_text, as_money(grant_text) AS bonus_grant,
    (count * price::DECIMAL(24, 2))::DECIMAL(24, 2) AS total_sum,
    json_type(item) = 'OBJECT'
        AND (count_text IS NULL OR count IS NOT NULL)
        AND (price_text IS NULL OR price IS NOT NULL)
        AND (payment_text IS NULL OR bonus_payment IS NOT NULL)
        AND (grant_text IS NULL OR bonus_grant IS NOT NULL) AS fits
FROM (
    SELECT DISTINCT event_id, loaded_at, unnest(items) AS item, unnest(range(len(items))) AS line_no
    FROM (SELECT *, json_extract(doc, '$.product_payments[*]') AS items FROM staged_payloads)
    WHERE source_table = 'bonussystem_events'
)
