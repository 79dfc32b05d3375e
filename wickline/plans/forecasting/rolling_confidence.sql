SELECT symbol, timeframe, ts, avg(close) OVER frame AS mean_close,
       if(mean_close > 0, 100 * stddev_pop(close) OVER frame / mean_close, 10) AS volatility,
       least(95, greatest(50, round_even(95 - 3 * volatility, 0)))::INT AS confidence
FROM ${archive_closes}
WINDOW frame AS (PARTITION BY symbol, timeframe ORDER BY ts ROWS 59 PRECEDING)
QUALIFY i >= 60
