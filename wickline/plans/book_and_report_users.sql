WITH requests AS (SELECT DISTINCT request_id, user_id, upper(symbol) AS symbol, received_at FROM app_requests),
candles AS (FROM ${unique_candles}),
answers AS (WITH ohlcv AS (FROM candles) FROM ${serve_forecast_requests} WHERE status = 'ok'),
forecasts AS (
    SELECT user_id, coin, confidence, created_at, NULL AS request_id, id FROM predictions WHERE user_id IS NOT NULL
    UNION ALL
    SELECT answers.user_id, coin, confidence, received_at, request_id, NULL
    FROM answers JOIN requests USING (request_id)
), deals AS (
    SELECT user_id, symbol, notional_value, created_at, NULL AS request_id, id FROM trades
    UNION ALL
    SELECT user_id, symbol, booked_value, received_at, request_id, NULL
    FROM ${execute_exchange_orders} JOIN requests USING (request_id) WHERE outcome = 'booked'
), forecasting AS (
    SELECT user_id, count(request_id) AS added, count(*) AS n, round_even(avg(confidence), 0) AS confidence,
           list(coin ORDER BY created_at DESC, request_id DESC NULLS LAST, id DESC)[:10] AS newest
    FROM forecasts GROUP BY user_id
), trading AS (
    SELECT user_id, count(request_id) AS added, count(*) AS n,
           sum(notional_value) FILTER (isfinite(notional_value)) AS total,
           list(symbol ORDER BY created_at DESC, request_id DESC NULLS LAST, id DESC)[:25] AS newest
    FROM deals GROUP BY user_id
)
SELECT user_id, coalesce(f.added, 0) AS new_predictions, coalesce(f.n, 0) AS total_predictions,
       coalesce(confidence, 0)::INT AS avg_confidence, coalesce(f.newest, []) AS recent_coins,
       coalesce(t.added, 0) AS new_trades, coalesce(t.n, 0) AS total_trades, coalesce(total, 0) AS traded_value,
       coalesce(t.newest, []) AS recent_symbols
FROM (SELECT id AS user_id FROM app_users) FULL JOIN forecasting f USING (user_id) FULL JOIN trading t USING (user_id)
