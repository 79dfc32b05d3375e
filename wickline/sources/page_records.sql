-- Every record of every candle page.
WITH pages AS (
    SELECT * EXCLUDE (body), TRY_CAST(body AS JSON) AS doc FROM api_responses WHERE http_status = 200
), lists AS (
    SELECT *, CASE WHEN json_type(doc, '$.Data.Data') = 'ARRAY' THEN json_extract(doc, '$.Data.Data[*]')
                   WHEN json_type(doc, '$.Data') = 'ARRAY' THEN json_extract(doc, '$.Data[*]')
                   WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data[*]') END AS items
    FROM pages
), records AS (
    SELECT * EXCLUDE (doc, items), len(items) AS n_records, unnest(items) AS r,
           generate_subscripts(items, 1)::INT AS position
    FROM lists
)
SELECT * EXCLUDE (r), r->>'UNIT' AS unit, r->>'TYPE' AS feed_type, r->>'MARKET' AS market,
       r->>'INSTRUMENT' AS instrument, NUMBER(r->>'TIMESTAMP') AS seconds,
       CASE WHEN seconds >= 0 AND seconds < 1e10 THEN trunc(seconds)::BIGINT END AS ts,
       NUMBER(r->>'OPEN') AS open, NUMBER(r->>'HIGH') AS high, NUMBER(r->>'LOW') AS low,
       NUMBER(r->>'CLOSE') AS close, NUMBER(r->>'VOLUME') AS volume,
       (ts + open + high + low + close) IS NOT NULL AS valid
FROM records
