WITH incoming AS (
    SELECT coin, r.timeframe, ts, open, high, low, close
    FROM ${page_records} r JOIN ${sync_cursors} c ON subject = coin || '-INR' AND r.timeframe = c.timeframe
    WHERE kind = 'sync' AND valid AND ts > cursor
    QUALIFY row_number() OVER (PARTITION BY coin, r.timeframe, ts ORDER BY response_id DESC, position DESC) = 1
)
SELECT incoming.*, if(id IS NULL, 'inserted', 'replaced') AS origin
FROM incoming LEFT JOIN ${unique_candles} USING (coin, timeframe, ts)
UNION ALL
SELECT coin, timeframe, ts, open, high, low, close, 'kept'
FROM ${unique_candles} ANTI JOIN incoming USING (coin, timeframe, ts)
