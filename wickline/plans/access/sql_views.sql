SELECT coin, count(*) AS candles,
       (SELECT count(*) FROM predictions p WHERE p.coin = o.coin AND p.timeframe = 'daily') AS forecasts,
       (SELECT count(DISTINCT user_id) FROM predictions p
        WHERE p.coin = o.coin AND p.timeframe = 'daily' AND user_id IN (SELECT id FROM app_users)) AS forecasters,
       (SELECT count(*) FROM trades WHERE symbol = o.coin || 'USDT') AS trade_count
FROM ohlcv o WHERE timeframe = 'daily' GROUP BY coin
