SELECT date_trunc('hour', event_ts) AS hour_start, count(DISTINCT event_id) AS event_count,
    count(line_no) AS line_count, coalesce(sum(total_sum), 0)::DECIMAL(24, 2) AS total_sum,
    coalesce(sum(bonus_payment), 0)::DECIMAL(24, 2) AS bonus_payment_sum,
    coalesce(sum(bonus_grant), 0)::DECIMAL(24, 2) AS bonus_granted_sum
FROM (
    SELECT * FROM event_documents
    WHERE sound AND event_type = 'bonus_transaction' AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) = 1
)
LEFT JOIN event_items USING (event_id, loaded_at)
GROUP BY hour_start
