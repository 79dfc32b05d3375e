-- A page is the first of its first three answers that has a list of records. Without one, its walk is broken.
WITH RECURSIVE records AS (SELECT * FROM ${page_records} WHERE valid),
answers AS (
    SELECT subject[:-5] AS symbol, timeframe, to_ts, response_id, http_status, TRY_CAST(body AS JSON) AS doc,
           row_number() OVER (PARTITION BY subject, timeframe, to_ts ORDER BY response_id) AS calls
    FROM api_responses
    WHERE kind = 'history' AND subject LIKE '%-USD' AND timeframe IS NOT NULL AND to_ts IS NOT NULL
), successes AS (
    SELECT symbol, timeframe, to_ts, min(response_id) AS response_id, min(calls) AS calls
    FROM answers
    WHERE calls <= 3 AND http_status = 200
      AND 'ARRAY' IN (json_type(doc, '$.Data.Data'), json_type(doc, '$.Data'), json_type(doc, '$.data'))
    GROUP BY ALL
), contents AS (
    SELECT response_id, count(*) FILTER (close * 92.38 >= 1) AS clean,
           min(ts - 1) FILTER (n_records >= coalesce(page_limit, 2000)) AS next_ts
    FROM records GROUP BY ALL
), asked AS (
    SELECT symbol, timeframe, max(to_ts) AS to_ts FROM answers GROUP BY ALL
    UNION ALL
    SELECT symbol, timeframe, next_ts
    FROM asked JOIN successes USING (symbol, timeframe, to_ts) JOIN contents USING (response_id) WHERE next_ts < to_ts
), visits AS (
    FROM asked LEFT JOIN successes USING (symbol, timeframe, to_ts) LEFT JOIN contents USING (response_id)
), walks AS (
    SELECT symbol, timeframe, max(to_ts) FILTER (response_id IS NULL) AS failed_to_ts,
           sum(coalesce(calls, 3))::INT AS calls, count(response_id)::INT AS pages,
           coalesce(sum(clean), 0)::BIGINT AS fetched, failed_to_ts IS NULL AND fetched > 0 AS replaced
    FROM visits GROUP BY symbol, timeframe
), archive AS (
    SELECT symbol, walks.timeframe, ts, close * 92.38 AS close
    FROM walks JOIN visits USING (symbol, timeframe) JOIN records USING (response_id)
    WHERE replaced AND records.close * 92.38 >= 1
    UNION ALL
    SELECT symbol, timeframe, ts, close
    FROM walks JOIN stored_candles USING (symbol, timeframe) WHERE NOT replaced AND layer = 'archive'
), described AS (
    SELECT symbol, timeframe, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
           sum(close) FILTER (isfinite(close)) AS close_sum
    FROM archive GROUP BY ALL
)
SELECT symbol, timeframe, if(failed_to_ts IS NULL, 'complete', 'broken') AS status, failed_to_ts, calls, pages, fetched,
       replaced, coalesce(n, 0) AS stored_rows, first_ts, last_ts, close_sum
FROM walks LEFT JOIN described USING (symbol, timeframe)
