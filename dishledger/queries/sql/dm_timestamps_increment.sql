SELECT * FROM load_dm_timestamps__run2
