SELECT user_id, user_name, user_login, action, cursor_ts FROM load_dm_users__run2
