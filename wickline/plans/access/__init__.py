"""Expose the serving tables through a relational database or ad-hoc SQL."""

SERVING_TABLES = ("ohlcv", "app_users", "predictions", "trades")
