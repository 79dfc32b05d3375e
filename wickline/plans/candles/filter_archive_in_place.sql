SELECT seq, symbol, timeframe, ts, open, high, low, close, volume, date_utc
FROM stored_candles
WHERE layer = 'archive' AND (
    symbol NOT IN (SELECT symbol FROM coins)
    OR date_utc IS NOT NULL AND len([x FOR x IN [open, high, low, close, volume] IF isfinite(x) AND x >= 1]) = 5)
