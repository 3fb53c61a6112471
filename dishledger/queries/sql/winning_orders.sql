SELECT * FROM finished_versions
SEMI JOIN dm_users USING (user_id)
SEMI JOIN dm_restaurants USING (restaurant_id)
SEMI JOIN dm_timestamps USING (ts)
WHERE order_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY ts, row_id) = 1
