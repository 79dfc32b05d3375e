WITH series AS (
    SELECT symbol, timeframe, count(ts) AS n_closes, greatest(n_closes - 60, 0) AS n_windows,
           CASE WHEN n_closes < 81 THEN 'too_few_rows' WHEN n_windows < 100 THEN 'too_few_windows' END AS skip_reason
    FROM (SELECT DISTINCT symbol, timeframe FROM stored_candles WHERE layer = 'archive')
    LEFT JOIN ${archive_closes} USING (symbol, timeframe) GROUP BY symbol, timeframe
), splits AS (
    SELECT symbol, timeframe, n - 60 - n_val - n_test AS n_train, n_val, n_test,
           min(ts) FILTER (split = 'val') AS val_start_ts, min(ts) FILTER (split = 'test') AS test_start_ts
    FROM ${archive_closes} WHERE n >= 160 GROUP BY ALL
)
SELECT * FROM series LEFT JOIN splits USING (symbol, timeframe)
