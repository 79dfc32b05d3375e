-- The usable entries of every ticker answer.
WITH answers AS (
    SELECT * EXCLUDE (body), TRY_CAST(body AS JSON) AS doc,
           coalesce(json_type(doc, '$.data.ticker') = 'ARRAY', false) AS nested,
           CASE WHEN nested THEN json_extract(doc, '$.data.ticker[*]') ELSE json_extract(doc, '$[*]') END AS items
    FROM api_responses WHERE kind = 'tickers' AND http_status = 200
), entries AS (
    SELECT * EXCLUDE (doc, items), unnest(items) AS e, generate_subscripts(items, 1)::INT AS position FROM answers
), typed AS (
    SELECT *, e->>'symbol' AS listed, CASE WHEN nested THEN NUMBER(e->>'last') ELSE NUMBER(e->>'price') END AS price
    FROM entries
)
SELECT *, replace(listed, '-', '') AS pair FROM typed WHERE listed <> '' AND price IS NOT NULL
