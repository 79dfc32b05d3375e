-- The archive's series, each close with its number i of n, the series' extremes and its split sizes.
SELECT *, row_number() OVER (series ORDER BY ts) AS i, count(*) OVER series AS n,
       min(close) OVER series AS lo, max(close) OVER series AS hi,
       floor(0.15 * (n - 60))::BIGINT AS n_test, floor(0.15 * (n - 60 - n_test))::BIGINT AS n_val,
       CASE WHEN i > n - n_test THEN 'test' WHEN i > n - n_test - n_val THEN 'val' ELSE 'train' END AS split
FROM (
    SELECT symbol, timeframe, ts, arg_max(close, seq) AS close
    FROM stored_candles WHERE layer = 'archive' AND ts IS NOT NULL AND isfinite(close) GROUP BY ALL
)
WINDOW series AS (PARTITION BY symbol, timeframe)
