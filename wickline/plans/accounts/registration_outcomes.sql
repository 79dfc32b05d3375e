-- What becomes of each registration, without the new ids, which are free to choose.
WITH asked AS (
    SELECT DISTINCT request_id, received_at, name, password_length,
           lower(regexp_replace(coalesce(email, ''), '^[\s\v]+|[\s\v]+$', '', 'g')) AS email
    FROM app_requests WHERE endpoint = 'register'
), checked AS (
    SELECT *, CASE WHEN email = '' OR coalesce(password_length, 0) = 0 THEN 'missing'
                   WHEN email NOT LIKE '_%@_%._%' OR email LIKE '%@%@%' THEN 'bad_email'
                   WHEN password_length < 6 THEN 'short_password'
                   WHEN email IN (SELECT email FROM app_users) THEN 'exists' END AS fault
    FROM asked
)
SELECT request_id, email,
       coalesce(fault, if(request_id = min(request_id) OVER (PARTITION BY email, fault), 'created', 'exists'))
           AS outcome,
       CASE WHEN outcome = 'created'
            THEN regexp_replace(coalesce(nullif(name, ''), split_part(email, '@', 1)), '^[\s\v]+|[\s\v]+$', '', 'g')
       END AS name,
       CASE WHEN outcome = 'created' THEN received_at END AS created_at
FROM checked
