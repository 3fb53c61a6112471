SELECT row_id, object_id AS user_id, update_ts, loaded_at, payload, doc,
    doc ->> 'name' AS user_name, doc ->> 'login' AS user_login, doc IS NOT NULL AS sound
FROM staged_payloads
WHERE source_table = 'ordersystem_users'
