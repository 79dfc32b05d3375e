-- The complete hourly rows of the archive, numbered per instrument from the newest.
SELECT seq, instrument, date_utc, open, high, low, close, volume,
       row_number() OVER (PARTITION BY instrument ORDER BY date_utc DESC, seq DESC) AS age
FROM stored_candles
WHERE layer = 'archive' AND timeframe = 'hourly' AND instrument IS NOT NULL AND date_utc IS NOT NULL
  AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
