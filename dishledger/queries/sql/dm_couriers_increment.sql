SELECT * FROM load_dm_couriers__run2
