SELECT row_id, order_key, user_id, restaurant_id, ts,
    CASE WHEN order_key IS NULL THEN 'no_key' WHEN t.id IS NULL THEN 'no_time'
        WHEN u.id IS NULL THEN 'unknown_user' WHEN r.id IS NULL THEN 'unknown_restaurant'
        ELSE 'superseded' END AS reason
FROM finished_versions
ANTI JOIN winning_orders USING (row_id)
LEFT JOIN dm_timestamps t USING (ts)
LEFT JOIN dm_users u USING (user_id)
LEFT JOIN dm_restaurants r USING (restaurant_id)
