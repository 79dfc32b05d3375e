WITH files AS (
    SELECT path, count(*) AS row_count,
           count(DISTINCT [ts]) = count(*) OR string_split(path, '/')[-1] ILIKE '%merged%' AS timestamp_unique,
           count(*) FILTER (NOT isnan(close)) > 0 AS close_has_values,
           concat_ws(';', if(count(ts) < count(*), 'ts_not_null', NULL),
                     if(count(instrument) < count(*), 'instrument_not_null', NULL),
                     if(bool_or(coalesce(isnan(open), true)), 'open_not_null', NULL),
                     if(bool_or(coalesce(isnan(high), true)), 'high_not_null', NULL),
                     if(bool_or(coalesce(isnan(low), true)), 'low_not_null', NULL),
                     if(bool_or(coalesce(isnan(close), true)), 'close_not_null', NULL),
                     if(min(open) < 0.01, 'open_min', NULL), if(min(high) < 0.01, 'high_min', NULL),
                     if(min(low) < 0.01, 'low_min', NULL), if(min(close) < 0.01, 'close_min', NULL)) AS failed_checks
    FROM stored_candles GROUP BY path
)
SELECT path, row_count, failed_checks = '' AS checks_passed, timestamp_unique, close_has_values,
       checks_passed AND timestamp_unique AND close_has_values AS success, failed_checks
FROM files
