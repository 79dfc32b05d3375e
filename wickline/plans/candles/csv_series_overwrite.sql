SELECT seq, symbol, timeframe, ts, open, high, low, close, volume
FROM stored_candles WHERE layer IN ('archive', 'live')
QUALIFY layer = max(layer) OVER (PARTITION BY symbol, timeframe)
