WITH texts(source, text, target) AS (
    SELECT 'raw_candles', timestamp_text, NUMBER(close) FROM raw_candles
    UNION ALL SELECT 'ohlcv', date_text, close FROM ohlcv
), points(source, micros, target) AS (
    SELECT source, CASE WHEN seconds >= 0 AND seconds < 1e10 THEN trunc(seconds)::BIGINT * 1000000
                        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                        THEN epoch_us(try_strptime(text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])) END, target
    FROM (SELECT *, NUMBER(text) AS seconds FROM texts)
    UNION ALL SELECT 'stored_candles', epoch_us(date_utc), close FROM stored_candles
), found(source, time_column, target_column) AS (
    VALUES ('raw_candles', 'timestamp_text', 'close'), ('stored_candles', 'date_utc', 'close'),
           ('ohlcv', 'date_text', 'close'), ('quotes', NULL, 'price')
)
SELECT source, time_column, target_column, if(time_column IS NULL, NULL, count(micros)) AS usable_rows,
       make_timestamp(min(micros)) AS first_time, make_timestamp(max(micros)) AS last_time,
       min(target) FILTER (micros IS NOT NULL AND isfinite(target)) AS target_min,
       max(target) FILTER (micros IS NOT NULL AND isfinite(target)) AS target_max
FROM found LEFT JOIN points USING (source) GROUP BY 1, 2, 3
