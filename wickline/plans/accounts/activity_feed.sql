WITH entries(user_id, place, action, location, occurred_at) AS (
    SELECT id, 0, 'Account Login', 'Local Session', last_login FROM app_users
    UNION ALL
    SELECT user_id, position, 'Prediction Generated (' || coin || ')', timeframe, created_at
    FROM ${recent_predictions} WHERE user_id IN (SELECT id FROM app_users)
    UNION ALL
    SELECT id, 11, 'Account Created', 'Account', created_at FROM app_users
), aged AS (
    SELECT *, (1767225600000000 - epoch_us(occurred_at)) // 60000000 AS m FROM entries WHERE occurred_at IS NOT NULL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS position, action, location, occurred_at,
       CASE WHEN m < 1 THEN 'Just now' WHEN m < 60 THEN m || 'm ago' WHEN m < 1440 THEN m // 60 || 'h ago'
            ELSE m // 1440 || 'd ago' END AS age
FROM aged QUALIFY position <= 10
