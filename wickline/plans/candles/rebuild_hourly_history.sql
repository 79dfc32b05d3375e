SELECT subject AS instrument, ts, open, high, low, close, volume,
       strftime(make_timestamp(ts * 1000000), '%Y-%m-%d %H:%M:%S+00:00') AS date_utc,
       strftime(make_timestamp((ts + 19800) * 1000000), '%Y-%m-%d %H:%M:%S+05:30') AS date_ist
FROM ${page_records}
WHERE kind = 'history' AND timeframe = 'hourly' AND subject LIKE '%-INR' AND valid
QUALIFY row_number() OVER (PARTITION BY subject, ts ORDER BY response_id, position) = 1 AND close >= 1
