-- The raw lines with their numbers read.
SELECT *, CASE WHEN seconds >= 0 AND seconds < 1e10 THEN trunc(seconds)::BIGINT END AS ts,
       coalesce(o >= 1 AND h >= 1 AND l >= 1 AND c >= 1, false) AS priced
FROM (
    SELECT *, string_split(path, '/')[-1] AS file, NUMBER(timestamp_text) AS seconds,
           NUMBER(open) AS o, NUMBER(high) AS h, NUMBER(low) AS l, NUMBER(close) AS c
    FROM raw_candles
)
