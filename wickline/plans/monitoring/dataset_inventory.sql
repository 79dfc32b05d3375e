WITH lines AS (
    SELECT 'raw' AS source, path, ts, c AS close,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                THEN epoch_us(try_strptime(date_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])) END AS micros
    FROM ${raw_lines}
    UNION ALL
    SELECT 'stored', path, if(ts >= 0 AND ts < 1e10, ts, NULL), if(isfinite(close), close, NULL), epoch_us(date_utc)
    FROM stored_candles
)
SELECT source, path, count(*) AS row_count, make_timestamp(coalesce(min(ts) * 1000000, min(micros))) AS min_time,
       make_timestamp(coalesce(max(ts) * 1000000, max(micros))) AS max_time,
       round_even((epoch(max_time) - epoch(min_time)) / 864, 0) / 100 AS span_days,
       min(close) AS close_min, max(close) AS close_max,
       round_even(max(size_bytes) * 1000 / 1048576, 0) / 1000 AS size_mb
FROM lines LEFT JOIN stored_files USING (path) GROUP BY source, path
