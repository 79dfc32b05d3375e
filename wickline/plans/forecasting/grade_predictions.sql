WITH targeted AS (
    SELECT *, if(timeframe = 'hourly', 3600, 86400) AS step,
           (floor(epoch(created_at) / step)::BIGINT + 1) * step AS ts,
           CASE WHEN isfinite(current_price) THEN nullif(current_price, 0) END AS base
    FROM predictions
), moves AS (
    SELECT p.id, is_correct, ts AS target_ts, CASE WHEN isfinite(close) THEN close END AS actual_price,
           CASE WHEN isfinite(predicted_price) THEN (predicted_price - base) / base * 100 END AS change_pct,
           [CASE WHEN x > 2 THEN 'bullish' WHEN x < -2 THEN 'bearish' WHEN x IS NOT NULL THEN 'neutral' END
            FOR x IN [change_pct, (actual_price - base) / base * 100]] AS trends
    FROM targeted p LEFT JOIN ohlcv USING (coin, timeframe, ts)
)
SELECT id, change_pct, trends[1] AS trend, target_ts, actual_price, trends[2] AS actual_trend,
       coalesce((trends[1] = trends[2])::INT, is_correct) AS is_correct
FROM moves
