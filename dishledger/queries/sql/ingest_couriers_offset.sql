-- Each position of a city's list is staged by the first pull that reaches it.
SELECT city_id, list_position, pull_id, courier_id, courier_name,
    max(list_length) OVER (PARTITION BY city_id) AS saved_offset
FROM listed_couriers
QUALIFY row_number() OVER (PARTITION BY city_id, list_position ORDER BY pull_id) = 1
