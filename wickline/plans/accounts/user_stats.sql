SELECT coalesce(u.id, user_id) AS user_id, u.id IS NOT NULL AS registered, count(p.id) AS total_predictions,
       coalesce(round_even(avg(confidence), 0), 0)::INT AS avg_confidence
FROM app_users u FULL JOIN (SELECT * FROM predictions WHERE user_id IS NOT NULL) p ON u.id = user_id GROUP BY 1, 2
