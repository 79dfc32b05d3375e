-- The user table after the sign-ins, without the ids, of which some are free to choose.
WITH sign_ins AS (
    SELECT email, arg_min(received_at, request_id) AS first_at, arg_max(received_at, request_id) AS last_at,
           arg_max(name, request_id) FILTER (name <> '') AS new_name,
           arg_max(avatar, request_id) FILTER (avatar <> '') AS new_avatar
    FROM app_requests WHERE endpoint = 'google' AND email <> '' GROUP BY email
)
SELECT email, coalesce(new_name, if(id IS NULL, 'Google User', name)) AS name, coalesce(new_avatar, avatar) AS avatar,
       if(id IS NULL, first_at, created_at) AS created_at, coalesce(last_at, last_login) AS last_login,
       if(last_at IS NULL, provider, 'google') AS provider,
       CASE WHEN last_at IS NULL THEN 'kept' WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM app_users FULL JOIN sign_ins USING (email)
