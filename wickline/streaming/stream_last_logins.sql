WITH logins AS (
    SELECT lower(regexp_replace(email, '^[\s\v]+|[\s\v]+$', '', 'g')) AS email, max(received_at) AS newest
    FROM app_requests WHERE endpoint = 'login' GROUP BY 1
)
SELECT id, email, greatest(u.last_login, newest) AS last_login,
       greatest(u.last_login, newest) IS DISTINCT FROM u.last_login AS changed
FROM app_users u LEFT JOIN logins USING (email)
