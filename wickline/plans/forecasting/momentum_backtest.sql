SELECT path, ts, close, close + (close - lag(close, 9) OVER series) / 9 AS predicted_price,
       lead(ts) OVER series AS next_ts, lead(close) OVER series AS next_close
FROM ${clean_candles}
WINDOW series AS (PARTITION BY path ORDER BY ts)
QUALIFY row_number() OVER series >= 60
