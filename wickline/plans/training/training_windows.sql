SELECT symbol, timeframe, i - 60 AS window_no, ts AS target_ts, split,
       list(scaled) OVER (PARTITION BY symbol, timeframe ORDER BY ts ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
           AS inputs,
       scaled AS target
FROM (SELECT *, if(hi = lo, 0, (close - lo) / (hi - lo)) AS scaled FROM ${archive_closes} WHERE n >= 160)
QUALIFY i > 60
