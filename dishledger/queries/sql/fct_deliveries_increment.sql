SELECT * EXCLUDE (recorded_order_id, recorded_courier_id) FROM load_fct_deliveries__run2
