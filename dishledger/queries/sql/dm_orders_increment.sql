SELECT * FROM load_dm_orders__run2
