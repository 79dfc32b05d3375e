WITH newest AS (
    SELECT pair, arg_max(price, quoted_at) AS price FROM ${standing_quotes} WHERE NOT testnet GROUP BY pair
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY coin, timeframe ORDER BY ts DESC) AS age FROM ohlcv WHERE isfinite(close)
), overlaid AS (
    SELECT coin, timeframe, age, price IS NOT NULL AS live,
           if(age = 1 AND live, price * coalesce((SELECT price FROM newest WHERE pair = 'USDINR'), 86.5), close) AS c
    FROM ranked LEFT JOIN newest ON pair = coin || 'USDT' WHERE age <= 60
), series AS (
    SELECT coin, timeframe, live, arg_min(c, age) AS current_price,
           current_price + (current_price - max(c) FILTER (age = 10)) / 9 AS predicted_price,
           if(avg(c) > 0, 100 * stddev_pop(c) / avg(c), 10) AS volatility
    FROM overlaid GROUP BY coin, timeframe, live HAVING count(*) = 60
)
SELECT *, least(95, greatest(50, round_even(95 - 3 * volatility, 0)))::INT AS confidence,
       100 * (predicted_price - current_price) / nullif(current_price, 0) AS change_pct,
       CASE WHEN change_pct > 2 THEN 'bullish' WHEN change_pct < -2 THEN 'bearish' ELSE 'neutral' END AS trend
FROM series
