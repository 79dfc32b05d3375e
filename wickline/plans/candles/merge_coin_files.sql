WITH labelled AS (
    SELECT lines.*, regexp_extract(file, '_(hourly|daily)\.csv$', 1) AS timeframe,
           coalesce(coins.symbol, upper(stem)) AS symbol
    FROM (SELECT *, replace(regexp_replace(file, '_(hourly|daily)\.csv$', ''), '_inr', '') AS stem
          FROM ${raw_lines}) lines
    LEFT JOIN coins ON alias = lower(stem)
    WHERE timeframe <> '' AND NOT contains(file, 'merged')
)
SELECT seq, timeframe, row_number() OVER (PARTITION BY timeframe ORDER BY seconds NULLS LAST, symbol, seq) AS position,
       symbol, symbol || '-INR' AS instrument, if(timeframe = 'hourly', 'HOUR', 'DAY') AS unit,
       timestamp_text, open, high, low, close, date_text
FROM labelled
