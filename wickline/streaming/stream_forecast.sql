WITH contexts AS (
    SELECT symbol, timeframe, least(count(*), 100)::INT AS n_context, max(ts) AS last_ts,
           list(close ORDER BY ts DESC)[:60] AS c
    FROM (
        SELECT symbol, timeframe, ts, arg_max(close, seq) AS close FROM stored_candles
        WHERE layer IN ('archive', 'live') AND ts IS NOT NULL AND isfinite(close) GROUP BY ALL
    ) GROUP BY ALL
)
SELECT * EXCLUDE (c), c[1] AS current_price, c[1] + (c[1] - c[10]) / 9 AS predicted_price,
       if(list_avg(c) > 0, 100 * list_stddev_pop(c) / list_avg(c), 10) AS volatility,
       least(95, greatest(50, round_even(95 - 3 * volatility, 0)))::INT AS confidence
FROM contexts WHERE n_context >= 60
