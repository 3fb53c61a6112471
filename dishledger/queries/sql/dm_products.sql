SELECT md5(concat(length(restaurant_id), ':', restaurant_id, length(product_id), ':', product_id))
    AS id,
    restaurant_id, product_id, product_name, product_price, active_from, active_to
FROM listed_products
SEMI JOIN dm_restaurants USING (restaurant_id)
QUALIFY row_number() OVER (
    PARTITION BY restaurant_id, product_id ORDER BY active_from DESC, row_id DESC, place DESC) = 1
