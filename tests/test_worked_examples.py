"""Small test cases with hand-calculated results, which also cross-check the reference SQL."""

import json
import math
from datetime import date

from pytest import approx

from tests.support import (
    NAN,
    NOW,
    timestamp_at,
    collect_by_key,
    read_csv_rows,
    make_provider_page,
    make_flat_candle,
    collect_rows,
)
from wickline.domain import DAY, HOUR
from wickline.jobs import JOBS


def values(df, *columns):
    return sorted(tuple(row[column] for column in columns) for row in collect_rows(df))


def test_decode_klines_converts_prices_to_inr(spark, make_data):
    body = json.dumps(
        [[NOW * 1000, "1", "4", "0.5", "2", "7"], [0, "1", "1", "1", "0", "1"]]
    )
    data_dir = make_data(
        api_responses=[{"kind": "klines", "subject": "AAAUSDT", "body": body}]
    )
    decoded_df = JOBS["decode_klines"](spark, data_dir)
    assert values(decoded_df, "open_time", "high", "close", "volume") == [
        (timestamp_at(0), approx(352.76), approx(176.38), 7)
    ]


def test_account_balances_excludes_zero_balances(spark, make_data):
    balances = [
        {"asset": "A", "free": "1.5"},
        {"asset": "B", "free": "0", "locked": "0"},
        {"asset": "C", "locked": 2},
    ]
    data_dir = make_data(
        api_responses=[
            {
                "kind": "account",
                "subject": "u",
                "body": json.dumps({"balances": balances}),
            }
        ]
    )
    assert values(
        JOBS["account_balances"](spark, data_dir), "asset", "free", "locked"
    ) == [("A", 1.5, 0), ("C", 0, 2)]


def test_bar_open_and_close_use_event_time_not_arrival_order(spark, make_data):
    ticks = [(50, 3.0), (10, 2.0), (20, 9.0), (HOUR, 1.0)]
    data_dir = make_data(
        quotes=[
            {"quoted_at": offset, "price": price, "volume": 1.0}
            for offset, price in ticks
        ],
        stored_candles=[
            make_flat_candle(price, ts=NOW + hour * HOUR, volume=2.0)
            for hour, price in [(5, 4.0), (0, 6.0)]
        ],
    )
    bars = values(
        JOBS["ticks_to_bars"](spark, data_dir),
        "timeframe",
        "open",
        "high",
        "low",
        "close",
        "volume",
    )
    assert bars == [
        ("daily", 2, 9, 1, 1, 4),
        ("hourly", 1, 1, 1, 1, 1),
        ("hourly", 2, 9, 2, 3, 3),
    ]
    assert values(
        JOBS["hourly_to_daily_bars"](spark, data_dir), "open", "low", "close", "volume"
    ) == [(6, 4, 4, 4)]


def test_chart_series_ends_with_forecast(spark, make_data):
    data_dir = make_data(
        ohlcv=[
            make_flat_candle(n + 0.125, ts=NOW - (60 - n) * HOUR) for n in range(1, 61)
        ],
        app_requests=[
            {"endpoint": "predict", "coin": "aaa", "timeframe": "hourly", "steps": 2}
        ],
    )
    points = values(
        JOBS["chart_series"](spark, data_dir), "label", "actual", "predicted"
    )
    assert points == [("1 h", 59.13, None), ("2 h", 60.13, 61.125)]


def test_user_stats_rounds_half_even_and_activity_feed_is_ordered(spark, make_data):
    data_dir = make_data(
        app_users=[
            {
                "id": "u",
                "email": "u@a.example",
                "created_at": -5 * HOUR,
                "last_login": -2 * HOUR,
            }
        ],
        predictions=[
            {"user_id": "u", "confidence": 92, "coin": "OLD", "created_at": -9},
            {"user_id": "u", "confidence": 93},
        ],
    )
    assert values(
        JOBS["user_stats"](spark, data_dir), "total_predictions", "avg_confidence"
    ) == [(2, 92)]
    actions = [
        action
        for _, action in values(
            JOBS["activity_feed"](spark, data_dir), "position", "action"
        )
    ]
    assert actions == [
        "Account Login",
        "Prediction Generated (AAA)",
        "Prediction Generated (OLD)",
        "Account Created",
    ]


def test_each_latency_metric_uses_its_own_denominator(spark, make_data):
    def make_scrape(offset, duration_sum, count):
        lines = [
            'http_requests_total{handler="/a"} 8',
            'http_requests_total{handler="/b"} 2',
        ]
        for suffix, value in {"sum": duration_sum, "count": count}.items():
            lines.append(
                f'http_request_duration_seconds_{suffix}{{handler="/a"}} {value}'
            )
        return {"scraped_at": offset, "body": "\n".join(lines)}

    data_dir = make_data(metric_scrapes=[make_scrape(5, 1, 4), make_scrape(10, 4, 6)])
    summary = collect_by_key(JOBS["service_summary"](spark, data_dir), "scraped_at")[
        timestamp_at(5)
    ]
    assert (summary["total_requests"], summary["avg_latency_ms"]) == (10, 100)
    top_handler = collect_by_key(
        JOBS["top_handlers"](spark, data_dir), "scraped_at", "position"
    )[timestamp_at(5), 1]
    assert (top_handler["handler"], top_handler["avg_latency_ms"]) == ("/a", 250)
    assert values(
        JOBS["mean_latency"](spark, data_dir), "window_end", "mean_seconds"
    ) == [(timestamp_at(60), 1.5)]


def test_quality_failures_are_counted_and_determine_readiness(spark, make_data):
    data_dir = make_data(
        coins=[{"symbol": "AAA"}],
        raw_candles=[
            make_flat_candle("1", timestamp_text="1", instrument="A", close=close)
            for close in ("1", "x", "0.001")
        ],
        stored_candles=[
            make_flat_candle(1.0, ts=ts, instrument="A") for ts in range(160)
        ]
        + [make_flat_candle(NAN, ts=160)],
        ohlcv=[make_flat_candle(1.0, ts=ts) for ts in range(60)],
    )
    failed_df = JOBS["quality_expectations"](spark, data_dir).filter("NOT passed")
    failures = values(failed_df, "column_name", "check_name", "failed_rows")
    assert failures == [("close", "min_value", 1), ("close", "not_null", 1)]
    readiness = values(
        JOBS["series_readiness"](spark, data_dir),
        "timeframe",
        "quality_ok",
        "trainable",
        "serves",
    )
    assert readiness == [
        ("daily", False, False, "no_data"),
        ("hourly", False, True, "momentum"),
    ]


def test_summary_checks_require_all_phrases_case_insensitively(spark, make_data):
    summaries = [
        {"kind": "summary", "subject": "AAA", "body": body}
        for body in ("ALPHA may Rise", "alpha falls")
    ]
    data_dir = make_data(
        coins=[{"symbol": "AAA", "required_phrases": ["Alpha", "rise"]}],
        api_responses=summaries,
    )
    assert values(JOBS["summary_checks"](spark, data_dir), "response_id", "passed") == [
        (1, True),
        (2, False),
    ]


def test_large_counter_value_causes_no_precision_loss_in_later_rates(spark, make_data):
    readings = {0: 0, 5: 1e19, 10: 0, 400: 30, 405: 60}
    scrapes = [
        {"scraped_at": offset, "body": f"http_requests_total {value}"}
        for offset, value in readings.items()
    ]
    data_dir = make_data(metric_scrapes=scrapes)
    assert values(JOBS["request_rates"](spark, data_dir), "scraped_at", "rate_1m")[
        -2:
    ] == [(timestamp_at(400), 0.5), (timestamp_at(405), 1)]


def test_exports_handle_overlong_coin_symbols(spark, make_data):
    symbols = ["AAA", "X" * 300, "/" * 100]
    response = {
        "kind": "history",
        "timeframe": "hourly",
        "to_ts": NOW,
        "body": make_provider_page([(NOW, 2.0)]),
    }
    data_dir = make_data(
        api_responses=[
            response | {"subject": f"{symbol}-{currency}"}
            for symbol in symbols
            for currency in ("USD", "INR")
        ]
    )
    assert set(
        collect_by_key(JOBS["backfill_history"](spark, data_dir), "symbol")
    ) == set(symbols)
    assert set(
        collect_by_key(JOBS["rebuild_hourly_history"](spark, data_dir), "instrument")
    ) == {f"{symbol}-INR" for symbol in symbols}


def test_candle_pages_emits_one_row_per_record_including_malformed(spark, make_data):
    records = [
        {"TIMESTAMP": "60.9", "CLOSE": " 1e2", "close": 5},
        {"TIMESTAMP": 1e10, "CLOSE": "1,2"},
        7,
    ]
    bodies = [
        json.dumps({"Data": {"Data": records}}),
        json.dumps({"data": []}),
        '{"Data": [{}',
    ]
    flattened_df = JOBS["candle_pages"](
        spark, make_data(api_responses=[{"kind": "sync", "body": b} for b in bodies])
    )
    assert values(flattened_df, "position", "ts", "close") == [
        (1, 60, 100),
        (2, None, None),
        (3, None, None),
    ]


def test_price_orders_uses_latest_valid_quote_from_matching_exchange(spark, make_data):
    quotes = [
        (5, "feed1", 10.0),
        (5, "feed2", 11.0),
        (6, "feed1", 0.0),
        (4, "testnet", 3.0),
        (8, "feed1", 99.0),
    ]
    order = {
        "endpoint": "order",
        "symbol": "aaausdt",
        "quantity": " 2 ",
        "received_at": 7,
    }
    data_dir = make_data(
        quotes=[
            {"quoted_at": offset, "provider": provider, "price": price}
            for offset, provider, price in quotes
        ],
        app_requests=[
            order,
            order | {"exchange_mode": "TestNet"},
            order | {"received_at": 4},
        ],
    )
    expected = [(1, "priced", 2, 22), (2, "priced", 4, 6), (3, "no_quote", None, None)]
    assert (
        values(
            JOBS["price_orders"](spark, data_dir),
            "request_id",
            "status",
            "quote_id",
            "notional",
        )
        == expected
    )


def test_normalize_fills_prices_from_report_and_falls_back_to_order_quantity(
    spark, make_data
):
    reports = {
        "2.50": {
            "orderId": 7,
            "executedQty": "2",
            "cummulativeQuoteQty": "9",
            "status": "PARTIAL",
        },
        "123456789012.1": {"orderId": "x"},
        "1": {"code": -1},
    }
    orders = [
        {"endpoint": "order", "quantity": quantity, "report": json.dumps(report)}
        for quantity, report in reports.items()
    ]
    fills_df = JOBS["normalize_fills"](spark, make_data(app_requests=orders))
    assert values(
        fills_df,
        "quantity",
        "executed_price",
        "status",
        "exchange_order_id",
        "sent_quantity",
    ) == [
        (2, 4.5, "partial", "7", "2.5"),
        (123456789012.1, 0, "filled", "x", "123456789012.1000061"),
    ]


def test_fx_conversion_uses_rate_as_of_quote_time(spark, make_data):
    rates = [
        {"pair": "USDINR", "quoted_at": offset, "price": rate}
        for offset, rate in [(20, 90.0), (10, 80.0)]
    ]
    data_dir = make_data(
        quotes=[
            *rates,
            *({"quoted_at": offset, "price": 2.0} for offset in (9, 10, 19, 20)),
        ]
    )
    converted = values(
        JOBS["fx_convert_quotes"](spark, data_dir), "quote_id", "rate_at", "price_inr"
    )
    assert converted == [
        (3, None, 173),
        (4, timestamp_at(10), 160),
        (5, timestamp_at(10), 160),
        (6, timestamp_at(20), 180),
    ]


def test_daily_notional_sums_buys_and_sells_by_utc_date(spark, make_data):
    trades = [
        (-1, 300.0, "buy"),
        (0, 700.0, "buy"),
        (DAY - 1, 400.0, "sell"),
        (5, NAN, "buy"),
    ]
    rows = [
        {"user_id": "u", "created_at": offset, "notional_value": value, "side": side}
        for offset, value, side in trades
    ]
    totals_df = JOBS["daily_notional"](
        spark, make_data(trades=[*rows, rows[0] | {"mode": "paper"}])
    )
    assert values(
        totals_df, "mode", "trade_date", "trade_count", "notional", "remaining"
    ) == [
        ("paper", date(2025, 12, 31), 1, 300, None),
        ("testnet", date(2025, 12, 31), 1, 300, 700),
        ("testnet", date(2026, 1, 1), 3, 1100, 0),
    ]


def test_forecast_context_keeps_latest_100_finite_closes(spark, make_data):
    data_dir = make_data(
        coins=[{"symbol": "AAA"}],
        ohlcv=[make_flat_candle(NAN if n == 50 else 1.0 * n, ts=n) for n in range(110)],
    )
    assert values(
        JOBS["forecast_context"](spark, data_dir),
        "timeframe",
        "status",
        "first_ts",
        "closes",
    ) == [
        ("daily", "no_data", None, []),
        ("hourly", "ok", 9, [*range(9, 50), *range(51, 110)]),
    ]


def test_rolling_confidence_computes_volatility_of_alternating_closes(spark, make_data):
    data_dir = make_data(
        stored_candles=[
            make_flat_candle(96.0 + 8 * (n % 2), ts=n * n) for n in range(61)
        ]
    )
    windows = values(
        JOBS["rolling_confidence"](spark, data_dir),
        "ts",
        "mean_close",
        "volatility",
        "confidence",
    )
    assert windows == [
        (59 * 59, approx(100), approx(4), 83),
        (60 * 60, approx(100), approx(4), 83),
    ]


def test_momentum_extrapolates_mean_of_last_nine_changes(spark, make_data):
    data_dir = make_data(
        raw_candles=[
            make_flat_candle(str(n * n), timestamp_text=str(n))
            for n in range(61, 0, -1)
        ]
    )
    forecasts = values(
        JOBS["momentum_backtest"](spark, data_dir),
        "ts",
        "predicted_price",
        "next_close",
    )
    assert forecasts == [(60, 3600 + 111, 3721), (61, 3721 + 113, None)]


def test_served_forecast_is_scored_against_next_candle_only(spark, make_data):
    forecasts = [(0, 103.0), (HOUR - 1, 96.0), (HOUR, 500.0), (1, NAN)]
    data_dir = make_data(
        predictions=[
            {"created_at": offset, "predicted_price": price}
            for offset, price in forecasts
        ],
        ohlcv=[
            make_flat_candle(1.0, ts=NOW),
            make_flat_candle(100.0, ts=NOW + HOUR),
            make_flat_candle(1.0, ts=NOW + 3 * HOUR),
        ],
    )
    errors = values(
        JOBS["ledger_forecast_errors"](spark, data_dir),
        "n_predictions",
        "n_scored",
        "rmse",
        "mae",
        "mape",
    )
    assert errors == [(4, 2, approx(math.sqrt(12.5)), 3.5, approx(3.5))]


def test_file_edges_reports_raw_boundary_timestamps_and_numeric_range(spark, make_data):
    edges_df = JOBS["file_edges"](
        spark,
        make_data(raw_candles=[{"timestamp_text": t} for t in ("9", None, "1e2", "x")]),
    )
    assert [tuple(row)[1:] for row in edges_df.collect()] == [
        (4, "9", None, "1e2", "x", 9, 100)
    ]


def test_resolve_file_names_requires_full_alias_match(spark, make_data):
    paths = [
        "raw/Alpha_inr_daily.csv",
        "raw/alpha_cash_inr_hourly.csv",
        "raw/alpha.CSV",
    ]
    data_dir = make_data(
        coins=[{"symbol": "AAA"}], stored_files=[{"path": path} for path in paths]
    )
    assert values(
        JOBS["resolve_file_names"](spark, data_dir),
        "stem",
        "symbol",
        "registered",
        "label",
        "model_name",
    ) == [
        ("Alpha", "AAA", True, "Alpha", "ALPHA_INR"),
        ("alpha_cash", "ALPHA_CASH", False, "Alpha", "ALPHA_CASH_INR"),
    ]


def test_summary_uses_thousands_separators_and_rounds_exact_double_value(
    spark, make_data
):
    forecast = {"current_price": 1234567.5, "predicted_price": 2.675}
    data_dir = make_data(
        coins=[{"symbol": "AAA", "name": "$1 Coin"}],
        predictions=[forecast, forecast | {"coin": "B"}],
    )
    ((summary,),) = values(JOBS["summary_texts"](spark, data_dir), "summary")
    assert summary.startswith(
        "The price of $1 Coin is predicted to move from 1,234,567.5 to 2.67. WARNING"
    )


def test_service_request_rate_handles_counter_reset(spark, make_data):
    readings = {1: 100, 50: 130, 70: 60}
    scrapes = [
        {"scraped_at": offset, "body": f"http_requests_total {value}"}
        for offset, value in readings.items()
    ]
    rates = values(
        JOBS["service_request_rate"](spark, make_data(metric_scrapes=scrapes)),
        "window_end",
        "rate",
    )
    assert rates == [
        (timestamp_at(60 * minute), rate)
        for minute, rate in enumerate([0.1, 0.3, 0.3, 0.3, 0.3, 0.2], start=1)
    ]


def test_retraining_evaluates_on_latest_closes_of_updated_archive(
    spark, make_data, out
):
    archived = [make_flat_candle(100.0 + n % 7, ts=n) for n in range(150)]
    live = [
        make_flat_candle(100.0 + n % 9, ts=n, layer="live") for n in range(140, 160)
    ]
    (row,) = JOBS["archive_and_retrain"](
        spark, make_data(stored_candles=archived + live), out, epochs=1
    ).collect()
    assert (row.added, row.n_closes, row.live_closes, row.lo, row.hi, row.n_test) == (
        10,
        160,
        20,
        100,
        108,
        15,
    )
    predicted = {
        int(record["ts"]): float(record["y_pred"])
        for record in read_csv_rows(f"{out}/predictions")
    }
    assert row.test_rmse == approx(
        math.sqrt(sum((100 + n % 9 - predicted[n]) ** 2 for n in range(145, 160)) / 15)
    )
