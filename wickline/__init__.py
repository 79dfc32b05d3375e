"""Wickline: Spark jobs for the candles, forecasts, orders and operational data of a cryptocurrency price service."""

__version__ = "0.1.0"
