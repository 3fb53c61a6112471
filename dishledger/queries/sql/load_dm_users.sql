WITH saved AS (:saved),
taken AS (
    SELECT * FROM user_documents
    WHERE sound AND user_id IS NOT NULL AND loaded_at < :cutoff
        AND update_ts > :cursor
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY update_ts DESC, row_id DESC) = 1
)
SELECT user_id,
    CASE WHEN n.user_id IS NULL THEN 'kept' WHEN o.user_id IS NULL THEN 'inserted'
        ELSE 'updated' END
        AS action,
    if(n.user_id IS NULL, o.user_name, n.user_name) AS user_name,
    if(n.user_id IS NULL, o.user_login, n.user_login) AS user_login,
    coalesce(max(n.update_ts) OVER (), (FROM saved)) AS cursor_ts
FROM load_dm_users__before o
FULL JOIN taken n USING (user_id)
