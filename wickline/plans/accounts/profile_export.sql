SELECT id, name, email, provider, created_at, last_login, TIMESTAMP '2026-01-01' AS exported_at,
       ['Profile Information', 'Account Activity', 'Prediction History'] AS data_types
FROM app_users
