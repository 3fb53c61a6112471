SELECT * FROM usable_deliveries
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY loaded_at, payload) = 1
