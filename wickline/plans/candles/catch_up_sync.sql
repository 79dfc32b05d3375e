WITH RECURSIVE records AS (SELECT * FROM ${page_records} WHERE valid),
answers AS (
    SELECT coin, c.timeframe, cursor, to_ts, max(response_id) AS response_id
    FROM api_responses r JOIN ${sync_cursors} c ON subject = coin || '-INR' AND r.timeframe = c.timeframe
    WHERE kind = 'history' AND to_ts IS NOT NULL GROUP BY ALL
), links AS (
    SELECT response_id, min(ts) AS oldest FROM records WHERE n_records >= coalesce(page_limit, 2000) GROUP BY ALL
), visits AS (
    (SELECT *, 1 AS page FROM answers QUALIFY to_ts = max(to_ts) OVER (PARTITION BY coin, timeframe))
    UNION ALL
    SELECT a.*, v.page + 1
    FROM visits v JOIN links USING (response_id)
    JOIN answers a ON a.coin = v.coin AND a.timeframe = v.timeframe AND a.to_ts = oldest - 1 AND a.to_ts < v.to_ts
    WHERE oldest > v.cursor
), incoming AS (
    SELECT coin, v.timeframe, ts, open, high, low, close
    FROM visits v JOIN records USING (response_id) WHERE ts > cursor
    QUALIFY row_number() OVER (PARTITION BY coin, v.timeframe, ts ORDER BY page DESC, position DESC) = 1
), synced AS (
    SELECT incoming.*, if(id IS NULL, 'inserted', 'replaced') AS origin
    FROM incoming LEFT JOIN ${unique_candles} USING (coin, timeframe, ts)
    UNION ALL
    SELECT coin, timeframe, ts, open, high, low, close, 'kept'
    FROM ${unique_candles} ANTI JOIN incoming USING (coin, timeframe, ts)
)
SELECT synced.*, coalesce(pages, 0)::INT AS pages_read
FROM synced LEFT JOIN (SELECT coin, timeframe, count(*) AS pages FROM visits GROUP BY ALL) USING (coin, timeframe)
