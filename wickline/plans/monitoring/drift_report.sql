WITH prices AS (
    SELECT symbol, timeframe, (layer = 'live')::INT AS live, unnest(['open', 'high', 'low', 'close']) AS column_name,
           unnest([open, high, low, close]) AS x
    FROM stored_candles
    WHERE layer IN ('archive', 'live') AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
), curves AS (
    SELECT *, (sum(1 - live) OVER test)::BIGINT AS n, (sum(live) OVER test)::BIGINT AS m,
           abs(sum(1 - live) OVER (test ORDER BY x) / n - sum(live) OVER (test ORDER BY x) / m) AS gap
    FROM prices WINDOW test AS (PARTITION BY symbol, timeframe, column_name)
)
SELECT symbol, timeframe, column_name, n AS n_reference, m AS n_current, max(gap) AS ks_statistic,
       max(gap) > 1.358 * sqrt((n + m) / (n * m)) AS drifted
FROM curves WHERE n > 0 AND m > 0 GROUP BY symbol, timeframe, column_name, n, m
