-- The serving table with one row per candle.
SELECT * FROM ohlcv QUALIFY id = max(id) OVER (PARTITION BY coin, timeframe, ts)
