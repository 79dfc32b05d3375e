SELECT response_id, position, subject, timeframe, ts, open, high, low, close, volume
FROM ${page_records} WHERE kind IN ('history', 'sync')
