WITH answers AS (
    SELECT *, json_extract(TRY_CAST(body AS JSON), '$.balances[*]') AS items
    FROM api_responses WHERE kind = 'account' AND http_status = 200
), entries AS (
    SELECT response_id, subject, fetched_at, unnest(items) AS e, generate_subscripts(items, 1)::INT AS position
    FROM answers
)
SELECT response_id, position, subject AS user_id, fetched_at, e->>'asset' AS asset,
       coalesce(NUMBER(e->>'free'), 0) AS free, coalesce(NUMBER(e->>'locked'), 0) AS locked
FROM entries WHERE free > 0 OR locked > 0
