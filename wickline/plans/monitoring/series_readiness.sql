WITH archived AS (
    SELECT symbol, timeframe, count(DISTINCT ts) FILTER (isfinite(close)) AS closes,
           count(DISTINCT ts) = count(*) AND count(instrument) = count(*)
               AND min(len([x FOR x IN [open, high, low, close] IF isfinite(x) AND x >= 0.01])) = 4 AS sound
    FROM stored_candles WHERE layer = 'archive' GROUP BY symbol, timeframe
)
SELECT symbol, timeframe, coalesce(sound, false) AS quality_ok, coalesce(closes, 0) AS archive_closes,
       archive_closes >= 160 AS trainable, coalesce(served, 0) AS serving_closes,
       coalesce(size_bytes > 0, false) AS has_model,
       CASE WHEN serving_closes = 0 THEN 'no_data' WHEN serving_closes < 60 THEN 'insufficient'
            WHEN has_model THEN 'model' ELSE 'momentum' END AS serves
FROM (SELECT symbol, alias, unnest(['hourly', 'daily']) AS timeframe FROM coins)
LEFT JOIN archived USING (symbol, timeframe)
LEFT JOIN (SELECT coin AS symbol, timeframe, count(*) AS served FROM ohlcv WHERE isfinite(close) GROUP BY ALL)
    USING (symbol, timeframe)
LEFT JOIN stored_files ON path = 'models/' || timeframe || '/' || upper(alias) || '_INR.model'
