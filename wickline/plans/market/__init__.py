"""Live market data: quotes, exchange rates, tickers and price snapshots."""
