WITH hourly AS (
    SELECT * FROM stored_candles
    WHERE layer = 'archive' AND timeframe = 'hourly' AND ts >= 0 AND ts < 1e10
      AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
    QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts)
)
SELECT symbol, ts // 86400 * 86400 AS ts, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, ts) AS close, sum(volume) FILTER (isfinite(volume)) AS volume, count(*) AS hours
FROM hourly GROUP BY 1, 2
