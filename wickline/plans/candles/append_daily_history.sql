SELECT subject, nullif(unit, '') AS unit, ts, nullif(feed_type, '') AS feed_type, nullif(market, '') AS market,
       nullif(instrument, '') AS instrument, open, high, low, close,
       strftime(make_timestamp(ts * 1000000), '%Y-%m-%d') AS date_text
FROM ${page_records} WHERE kind = 'history' AND timeframe = 'daily' AND subject LIKE '%-INR' AND valid
