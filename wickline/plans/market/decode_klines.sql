WITH answers AS (
    SELECT *, json_extract(TRY_CAST(body AS JSON), '$[*]') AS items
    FROM api_responses WHERE kind = 'klines' AND http_status = 200
), klines AS (
    SELECT response_id, subject, timeframe, unnest(items) AS k, generate_subscripts(items, 1)::INT AS position
    FROM answers WHERE len([1 FOR item IN items IF json_type(item) <> 'ARRAY']) = 0
), timed AS (SELECT *, NUMBER(k->>0) AS ms FROM klines)
SELECT response_id, position, subject AS pair, timeframe,
       CASE WHEN ms >= 0 AND ms < 1e13 THEN make_timestamp(trunc(ms)::BIGINT * 1000) END AS open_time,
       NUMBER(k->>1) * 88.19 AS open, NUMBER(k->>2) * 88.19 AS high, NUMBER(k->>3) * 88.19 AS low,
       NUMBER(k->>4) * 88.19 AS close, NUMBER(k->>5) AS volume
FROM timed WHERE close <> 0
