WITH misses AS (
    SELECT *, lag(close) OVER series AS p, abs(close - (p + (p - lag(close, 10) OVER series) / 9)) AS miss,
           100 * miss / greatest(abs(close), 1e-8) AS pct
    FROM ${archive_closes} WHERE n >= 160 WINDOW series AS (PARTITION BY symbol, timeframe ORDER BY ts)
)
SELECT symbol, timeframe, 60 AS window_size, 1 AS horizon,
       sqrt(avg(miss * miss) FILTER (split = 'val')) AS val_rmse, avg(miss) FILTER (split = 'val') AS val_mae,
       avg(pct) FILTER (split = 'val') AS val_mape,
       sqrt(avg(miss * miss) FILTER (split = 'test')) AS test_rmse, avg(miss) FILTER (split = 'test') AS test_mae,
       avg(pct) FILTER (split = 'test') AS test_mape
FROM misses GROUP BY symbol, timeframe
