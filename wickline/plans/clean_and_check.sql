WITH cleaned AS (SELECT * FROM ${refresh_clean_layer}),
files AS (
    SELECT DISTINCT regexp_extract(file, '^(.*)_inr_(hourly|daily)\.csv$', 1) AS stem,
           regexp_extract(file, '^(.*)_inr_(hourly|daily)\.csv$', 2) AS timeframe
    FROM ${raw_lines} WHERE timeframe <> ''
), series AS (
    SELECT DISTINCT coins.symbol, timeframe
    FROM files LEFT JOIN coins by_alias ON by_alias.alias = lower(stem)
    JOIN coins ON coins.symbol = coalesce(by_alias.symbol, upper(stem))
    QUALIFY count(DISTINCT timeframe) OVER (PARTITION BY coins.symbol) = 2
), samples AS (
    SELECT symbol, timeframe, 'archive' AS layer, open, high, low, close FROM cleaned
    UNION ALL
    SELECT symbol, timeframe, layer, open, high, low, close FROM stored_candles WHERE layer = 'live'
), drifted AS (
    WITH stored_candles AS (FROM samples) FROM ${drift_summary}
), counted AS (
    SELECT symbol, timeframe, count(*) AS n, max(ts) AS ts, arg_max(close, ts) AS close FROM cleaned GROUP BY ALL
)
SELECT symbol, timeframe, coalesce(n, 0) AS row_count, n IS NOT NULL AS success,
       drifted_columns, max_statistic, retrain,
       if(timeframe = 'hourly', least(row_count, 500), 0) AS feature_rows,
       CASE WHEN timeframe = 'hourly' THEN make_timestamp(ts * 1000000) END AS feature_time,
       CASE WHEN timeframe = 'hourly' THEN close::FLOAT END AS feature_close
FROM series LEFT JOIN counted USING (symbol, timeframe) LEFT JOIN drifted USING (symbol, timeframe)
