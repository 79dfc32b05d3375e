-- Each forecast request with the newest 60 closes that it could see, newest first.
SELECT request_id, user_id, r.coin, r.timeframe, steps, received_at, coalesce(closes, []) AS closes
FROM (SELECT DISTINCT * REPLACE (upper(coin) AS coin) FROM app_requests WHERE endpoint = 'predict') r
ASOF LEFT JOIN (
    SELECT coin, timeframe, ts,
           list_reverse(list(close) OVER (PARTITION BY coin, timeframe ORDER BY ts ROWS 59 PRECEDING)) AS closes
    FROM ohlcv WHERE isfinite(close)
) c ON c.coin = r.coin AND c.timeframe = coalesce(r.timeframe, 'hourly') AND epoch(received_at) >= ts
