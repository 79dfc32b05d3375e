"""DDL schemas for the service's input tables."""

SCHEMAS = {
    "coins": "symbol string, alias string, name string, exchange_symbol string, required_phrases array<string>",
    "raw_candles": """seq bigint, path string, unit string, timestamp_text string, feed_type string, market string,
        instrument string, open string, high string, low string, close string, date_text string""",
    "stored_candles": """seq bigint, path string, layer string, symbol string, timeframe string, ts bigint,
        instrument string, open double, high double, low double, close double, volume double, date_utc timestamp""",
    "ohlcv": """id bigint, coin string, timeframe string, ts bigint, open double, high double, low double,
        close double, date_text string""",
    "stored_files": "path string, size_bytes bigint",
    "api_responses": """response_id bigint, run_id bigint, kind string, provider string, subject string,
        timeframe string, to_ts bigint, page_limit int, fetched_at timestamp, http_status int, body string""",
    "quotes": "quote_id bigint, provider string, pair string, price double, volume double, quoted_at timestamp",
    "app_users": """id string, email string, name string, avatar string, created_at timestamp, last_login timestamp,
        password_hash string, provider string""",
    "app_requests": """request_id bigint, endpoint string, received_at timestamp, user_id string, coin string,
        timeframe string, steps int, symbol string, side string, quantity string, exchange_mode string,
        confirm_live boolean, report string, email string, name string, avatar string, password_length int""",
    "predictions": """id bigint, user_id string, coin string, timeframe string, current_price double,
        predicted_price double, confidence int, created_at timestamp, is_correct int""",
    "trades": """id bigint, user_id string, symbol string, side string, quantity double, executed_price double,
        notional_value double, mode string, status string, created_at timestamp""",
    "metric_scrapes": "instance string, scraped_at timestamp, body string",
}
