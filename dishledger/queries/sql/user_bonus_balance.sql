SELECT *,
    sum(granted - spent) OVER (PARTITION BY user_id ORDER BY ts, order_key)::DECIMAL(24, 2)
        AS balance,
    spent > 0 AND spent > balance - granted + spent AS overdrawn
FROM (
    SELECT user_id, order_key, ts, coalesce(sum(bonus_grant), 0)::DECIMAL(24, 2) AS granted,
        coalesce(sum(bonus_payment), 0)::DECIMAL(24, 2) AS spent
    FROM closed_sales
    GROUP BY ALL
)
