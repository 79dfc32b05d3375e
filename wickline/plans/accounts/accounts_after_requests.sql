-- The accounts once the whole log is applied, without their ids, of which the new ones are free to choose.
WITH asked AS (
    SELECT DISTINCT request_id, endpoint, received_at, name,
           if(endpoint = 'google', nullif(email, ''), lower(regexp_replace(email, '^[\s\v]+|[\s\v]+$', '', 'g'))) AS email
    FROM app_requests WHERE endpoint IN ('google', 'login')
), opened AS (
    FROM (
        SELECT email, name, 'email' AS provider, created_at, 'register' AS origin, request_id AS created_by
        FROM ${registration_outcomes} WHERE outcome = 'created'
        UNION ALL
        SELECT email, 'Google User', 'google', received_at, 'google', request_id
        FROM asked ANTI JOIN app_users USING (email) WHERE endpoint = 'google' AND email IS NOT NULL
    ) QUALIFY created_by = min(created_by) OVER (PARTITION BY email)
), accounts AS (
    SELECT email, name, provider, created_at, last_login, 'stored' AS origin FROM app_users
    UNION ALL BY NAME
    SELECT *, created_at AS last_login FROM opened
), activity AS (
    SELECT email, count(*) FILTER (endpoint = 'google') AS sign_ins, count(*) FILTER (endpoint = 'login') AS logins,
           arg_max(received_at, request_id) AS last_seen,
           arg_max(asked.name, request_id) FILTER (endpoint = 'google' AND asked.name <> '') AS given_name
    FROM asked LEFT JOIN opened USING (email) WHERE created_by IS NULL OR request_id >= created_by GROUP BY email
)
SELECT email, coalesce(given_name, name) AS name, if(activity.sign_ins > 0, 'google', provider) AS provider, created_at,
       coalesce(last_seen, last_login) AS last_login, origin, created_by,
       coalesce(sign_ins, 0) AS sign_ins, coalesce(logins, 0) AS logins
FROM accounts LEFT JOIN activity USING (email)
