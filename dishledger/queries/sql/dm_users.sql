SELECT md5(length(user_id) || ':' || user_id) AS id, user_id, user_name, user_login
FROM user_documents
WHERE sound AND user_id IS NOT NULL AND update_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY update_ts DESC, row_id DESC) = 1
