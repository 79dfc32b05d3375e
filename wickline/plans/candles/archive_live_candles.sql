WITH united AS (
    SELECT * FROM stored_candles WHERE layer IN ('archive', 'live')
    QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, ts ORDER BY layer DESC, seq DESC) = 1
), grown AS (
    SELECT symbol, timeframe, afterwards - beforehand AS added
    FROM (SELECT symbol, timeframe, count(*) AS afterwards FROM united GROUP BY ALL)
    JOIN (SELECT symbol, timeframe, count(*) AS beforehand FROM stored_candles WHERE layer = 'archive' GROUP BY ALL)
    USING (symbol, timeframe)
    WHERE afterwards > beforehand
)
SELECT seq, symbol, timeframe, ts, open, high, low, close, volume, layer AS source, added
FROM united JOIN grown USING (symbol, timeframe)
UNION ALL
SELECT seq, symbol, timeframe, ts, open, high, low, close, volume, layer, 0
FROM stored_candles ANTI JOIN grown USING (symbol, timeframe) WHERE layer = 'archive'
