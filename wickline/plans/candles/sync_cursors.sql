SELECT symbol AS coin, series.timeframe, count(ts) AS stored_rows, max(ts) AS newest_ts,
       if(count(ts) > 65, max(ts), 1758585600) AS cursor
FROM (SELECT symbol, unnest(['hourly', 'daily']) AS timeframe FROM coins) series
LEFT JOIN ${unique_candles} held ON coin = symbol AND held.timeframe = series.timeframe
GROUP BY symbol, series.timeframe
