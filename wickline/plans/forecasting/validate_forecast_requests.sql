SELECT DISTINCT request_id, upper(coin) AS coin, timeframe, steps,
       CASE WHEN coin IS NULL OR upper(coin) NOT IN (SELECT symbol FROM coins) THEN 'unknown_coin'
            WHEN timeframe IS NULL OR timeframe NOT IN ('hourly', 'daily') THEN 'bad_timeframe'
            WHEN steps IS NULL OR steps < 1 OR steps > if(timeframe = 'hourly', 24, 30) THEN 'bad_steps'
       END AS reject_reason
FROM app_requests WHERE endpoint = 'predict'
