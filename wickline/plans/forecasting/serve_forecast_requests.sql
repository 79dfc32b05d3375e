WITH market AS (SELECT * FROM ${standing_quotes} WHERE NOT testnet),
overlaid AS (
    SELECT r.*, CASE WHEN len(closes) = 60
                     THEN [coalesce(q.price * coalesce(fx.price, 86.5), closes[1])] || closes[2:] END AS c
    FROM ${request_contexts} r
    ASOF LEFT JOIN market q ON q.pair = coin || 'USDT' AND received_at >= q.quoted_at
    ASOF LEFT JOIN (SELECT * FROM market WHERE pair = 'USDINR') fx ON received_at >= fx.quoted_at
), measured AS (SELECT *, if(list_avg(c) > 0, 100 * list_stddev_pop(c) / list_avg(c), 10) AS v FROM overlaid)
SELECT request_id, coalesce(user_id, 'anonymous') AS user_id, coin, coalesce(timeframe, 'hourly') AS timeframe,
       CASE len(closes) WHEN 0 THEN 'no_data' WHEN 60 THEN 'ok' ELSE 'insufficient' END AS status,
       c[1] AS current_price, c[1] + (c[1] - c[10]) / 9 AS predicted_price,
       CASE WHEN c IS NOT NULL THEN least(95, greatest(50, round_even(95 - 3 * v, 0)))::INT END AS confidence
FROM measured
