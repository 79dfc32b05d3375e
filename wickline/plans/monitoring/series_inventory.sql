SELECT coin, timeframe, count(*) AS row_count, to_timestamp(min(t)) AS min_time, to_timestamp(max(t)) AS max_time,
       round_even((max(t) - min(t)) / 864, 0) / 100 AS span_days
FROM (SELECT *, if(ts >= 0 AND ts < 1e10, ts, NULL) AS t FROM ohlcv) GROUP BY ALL
