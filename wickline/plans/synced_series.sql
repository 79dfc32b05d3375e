-- What the serving cycle says of every series, without the columns that depend on a model.
WITH synced AS (FROM ${sync_candles}),
forecasts AS (WITH ohlcv AS (FROM synced) FROM ${forecast_all_series}),
series AS (
    SELECT coin, timeframe, count(*) FILTER (origin <> 'kept') AS synced_rows,
           count(*) FILTER (isfinite(close)) AS n_closes, max(ts) FILTER (isfinite(close)) AS last_ts,
           arg_max(close, ts) FILTER (isfinite(close)) AS last_close
    FROM synced FULL JOIN ${sync_cursors} USING (coin, timeframe) GROUP BY ALL
)
SELECT series.*, CASE WHEN n_closes = 0 THEN 'no_data' WHEN n_closes < 60 THEN 'insufficient' ELSE 'ok' END AS status,
       live, current_price, predicted_price AS momentum_price, confidence
FROM series LEFT JOIN forecasts USING (coin, timeframe)
