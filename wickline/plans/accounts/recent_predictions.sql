SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC)::INT AS position,
       * EXCLUDE (user_id, is_correct)
FROM predictions WHERE user_id IS NOT NULL QUALIFY position <= 10
