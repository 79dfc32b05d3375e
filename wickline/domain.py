"""Domain constants shared by all jobs."""

HOUR = 3_600
DAY = 86_400

TIMEFRAMES = ("hourly", "daily")
PRICES = ("open", "high", "low", "close")

# Key columns that identify a series in the candle files and in the serving table, respectively.
SERIES_KEY = ("symbol", "timeframe")
SERVED_SERIES_KEY = ("coin", "timeframe")
CANDLE_KEY = [*SERVED_SERIES_KEY, "ts"]

# Jobs never read the wall clock, so reruns are deterministic. Jobs that need the current time take ``as_of`` in
# epoch seconds, which defaults to 2026-01-01 00:00:00 UTC.
DEFAULT_AS_OF = 1_767_225_600

# USD/INR exchange rates for backfilled history, exchange klines, and quotes with no known rate yet.
HISTORY_USD_INR = 92.38
KLINE_USD_INR = 88.19
FALLBACK_USD_INR = 86.5

# Minimum prices in INR accepted by cleaning and by the data quality checks, respectively.
PRICE_FLOOR = 1.0
QUALITY_FLOOR = 0.01

# A forecast uses the last LOOKBACK closes from a context window of at most CONTEXT_SIZE closes.
LOOKBACK = 60
CONTEXT_SIZE = 100
