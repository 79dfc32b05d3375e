-- What archiving and retraining say of every series, without the model's error.
WITH archive AS (FROM ${archive_live_candles}),
closes AS (
    SELECT * FROM archive WHERE ts IS NOT NULL AND isfinite(close)
    QUALIFY seq = max(seq) OVER (PARTITION BY symbol, timeframe, ts)
)
SELECT symbol, timeframe, added, count(ts) AS n_closes, count(*) FILTER (source = 'live') AS live_closes,
       n_closes >= 160 AS trained, if(trained, max(ts), NULL) AS last_ts, if(trained, min(close), NULL) AS lo,
       if(trained, max(close), NULL) AS hi, if(trained, floor(0.15::DOUBLE * (n_closes - 60))::BIGINT, NULL) AS n_test
FROM (SELECT DISTINCT symbol, timeframe, added FROM archive) LEFT JOIN closes USING (symbol, timeframe, added)
GROUP BY symbol, timeframe, added
