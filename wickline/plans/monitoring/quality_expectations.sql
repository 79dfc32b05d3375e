WITH cells AS (
    SELECT path, unnest(['timestamp_text', 'instrument', 'open', 'high', 'low', 'close']) AS column_name,
           unnest([timestamp_text, instrument, open, high, low, close]) AS text,
           unnest([seconds, if(instrument <> '', 1, NULL), o, h, l, c]) AS value
    FROM ${raw_lines}
), counted AS (
    SELECT path, column_name, count(*) AS row_count,
           [if(count(text) = 0, count(*), 0), count(*) - count(value), count(*) FILTER (value < 0.01)] AS failures
    FROM cells GROUP BY path, column_name
), checks AS (
    SELECT path, column_name, unnest(['exists', 'not_null', 'min_value']) AS check_name, row_count,
           unnest(failures) AS failed_rows
    FROM counted
)
SELECT *, failed_rows = 0 AS passed
FROM checks WHERE check_name <> 'min_value' OR column_name IN ('open', 'high', 'low', 'close')
