SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC)::INT AS position,
       * EXCLUDE (user_id)
FROM trades QUALIFY position <= 25
