SELECT user_id, u.user_name, u.user_login, max(update_ts) AS update_ts
FROM dm_users u
JOIN user_documents USING (user_id)
WHERE sound
GROUP BY ALL
