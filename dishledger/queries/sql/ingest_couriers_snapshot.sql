SELECT courier_id, courier_name, city_id, fetched_at AS loaded_at, payload AS object_value
FROM listed_couriers
WHERE courier_id IS NOT NULL
    AND pull_id
        IN (SELECT max(pull_id) FROM complete_pulls WHERE feed = 'couriers' GROUP BY city_id)
QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY pull_id DESC, list_position DESC) = 1
