WITH RECURSIVE records AS (SELECT * FROM ${page_records} WHERE valid),
answers AS (
    SELECT subject[:-5] AS symbol, timeframe, to_ts, max(response_id) AS response_id
    FROM api_responses
    WHERE kind = 'history' AND subject LIKE '%-USD' AND timeframe IS NOT NULL AND to_ts IS NOT NULL GROUP BY ALL
), links AS (
    SELECT response_id, min(ts) - 1 AS next_ts FROM records WHERE n_records >= coalesce(page_limit, 2000) GROUP BY ALL
), visits AS (
    (SELECT *, 1 AS page FROM answers QUALIFY to_ts = max(to_ts) OVER (PARTITION BY symbol, timeframe))
    UNION ALL
    SELECT a.*, v.page + 1
    FROM visits v JOIN links USING (response_id)
    JOIN answers a ON a.symbol = v.symbol AND a.timeframe = v.timeframe AND a.to_ts = next_ts AND a.to_ts < v.to_ts
)
SELECT symbol, v.timeframe, page, ts, coalesce(feed_type, '267') AS feed_type, coalesce(market, 'cadli') AS market,
       open * 92.38 AS open, high * 92.38 AS high, low * 92.38 AS low, close * 92.38 AS close,
       r.close * 92.38 >= 1 AS in_clean
FROM visits v JOIN records r USING (response_id)
