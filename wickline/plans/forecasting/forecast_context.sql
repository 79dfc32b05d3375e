WITH newest AS (
    SELECT * FROM ohlcv WHERE isfinite(close)
    QUALIFY row_number() OVER (PARTITION BY coin, timeframe ORDER BY ts DESC) <= 100
)
SELECT coin, timeframe,
       CASE WHEN count(ts) = 0 THEN 'no_data' WHEN count(ts) < 60 THEN 'insufficient' ELSE 'ok' END AS status,
       count(ts)::INT AS n_closes, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(list(close ORDER BY ts) FILTER (ts IS NOT NULL), []) AS closes
FROM (SELECT symbol AS coin, unnest(['hourly', 'daily']) AS timeframe FROM coins)
LEFT JOIN newest USING (coin, timeframe) GROUP BY ALL
