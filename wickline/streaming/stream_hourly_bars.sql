SELECT pair, to_timestamp(ts) AS hour_start, open, high, low, close, volume, ticks
FROM ${ticks_to_bars} WHERE timeframe = 'hourly'
