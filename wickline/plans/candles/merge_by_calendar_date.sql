WITH dated AS (
    SELECT *, try_strptime(date_text, [
               '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S', '%d-%m-%Y', '%d-%m-%Y %H:%M', '%d-%m-%Y %H:%M:%S',
               '%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) AS candle_time,
           string_split(file, '_')[1] AS word, regexp_extract(path, '_(hourly|daily)\.csv$', 1) AS timeframe
    FROM ${raw_lines}
    WHERE regexp_full_match(date_text, '(\d{4}-\d\d-\d\d|\d\d-\d\d-\d{4}|\d\d/\d\d/\d{4})( \d\d:\d\d(:\d\d)?)?')
)
SELECT seq, timeframe, upper(word[:1]) || lower(word[2:]) AS label, candle_time,
       o AS open, h AS high, l AS low, c AS close
FROM dated WHERE priced AND candle_time IS NOT NULL AND timeframe <> ''
