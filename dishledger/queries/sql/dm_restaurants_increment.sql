SELECT * FROM load_dm_restaurants__run2
