-- The serving table after the upsert, without the ids, of which the new ones are free to choose.
WITH incoming AS (
    SELECT symbol AS coin, timeframe, ts, open, high, low, close
    FROM stored_candles
    WHERE layer = 'live' AND ts >= 0 AND ts < 1e10
      AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    QUALIFY seq = max(seq) OVER (PARTITION BY symbol, timeframe, ts)
)
SELECT incoming.*, if(id IS NULL, strftime(make_timestamp(ts * 1000000), '%Y-%m-%d %H:%M:%S'), date_text) AS date_text,
       if(id IS NULL, 'inserted', 'updated') AS origin
FROM incoming LEFT JOIN ohlcv USING (coin, timeframe, ts)
UNION ALL
SELECT ohlcv.* EXCLUDE (id), 'kept' FROM ohlcv ANTI JOIN incoming USING (coin, timeframe, ts)
