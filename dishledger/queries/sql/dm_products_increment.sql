SELECT * FROM load_dm_products__run2
