"""Tests for forecasts, prices, orders, accounts and counters against hand-computed results."""

import json
import re
import statistics
from pathlib import Path

import pytest
from pytest import approx

from tests.support import (
    NAN,
    NOW,
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    collect_rows,
    run_reference_sql,
)
from wickline.domain import HOUR
from wickline.plans.accounts import profiles, sign_ups
from wickline.plans.forecasting import current, outcomes, requests
from wickline.plans.ledgers import open_ledger_table
from wickline.plans.market import exchange, quotes
from wickline.plans.telemetry import rates, snapshots
from wickline.plans.trading import limits, orders
from wickline.sources.inputs import load


def series(closes, coin="AAA"):
    return [
        {"coin": coin, "ts": NOW - hours_ago * HOUR, "close": close}
        for hours_ago, close in enumerate(reversed(closes))
    ]


def order(quantity, **overrides):
    defaults = {
        "user_id": "u",
        "symbol": "aaausdt",
        "side": "Buy",
        "exchange_mode": "testnet",
        "confirm_live": True,
    }
    return {"endpoint": "order", "quantity": str(quantity)} | defaults | overrides


def collect_column(df, column, order_by="request_id"):
    return [row[column] for row in collect_rows(df.orderBy(order_by))]


class TestForecasts:
    def test_forecasts_rising_flat_and_zero_series_and_skips_short_series(
        self, spark, make_data
    ):
        candles = (
            series(range(101, 201))
            + series([0.1] * 60, "FLAT")
            + series([0] * 60, "ZERO")
        )
        data = make_data(ohlcv=candles + series([1] * 59 + [NAN], "SHORT"))
        forecasts = {
            row["coin"]: (
                row["predicted_price"],
                row["volatility"],
                row["confidence"],
                row["trend"],
            )
            for row in collect_rows(current.forecast_all_series(spark, data))
        }
        assert forecasts == {
            "AAA": (201, approx(10.1572, abs=1e-4), 65, "neutral"),
            "FLAT": (0.1, 0, 95, "neutral"),
            "ZERO": (0, 10, 65, "neutral"),
        }

    def test_noise_is_standard_normal_and_deterministic_per_seed(
        self, spark, make_data
    ):
        data = make_data(
            ohlcv=[
                row for coin in range(400) for row in series([90, 110] * 30, f"C{coin}")
            ]
        )

        def predict_prices(seed):
            return collect_column(
                current.forecast_all_series(spark, data, seed),
                "predicted_price",
                "coin",
            )

        noise = [
            noisy - baseline
            for noisy, baseline in zip(predict_prices(1), predict_prices(None))
        ]
        assert (statistics.fmean(noise), statistics.stdev(noise)) == approx(
            (0, 1), abs=0.15
        )
        assert predict_prices(1) == predict_prices(1) != predict_prices(2)

    def test_requests_use_point_in_time_data_and_are_recorded_once(
        self, spark, make_data, out
    ):
        data = make_data(
            ohlcv=series(range(1, 61)),
            quotes=[
                {"price": 2.0, "quoted_at": 10},
                {"pair": "USDINR", "price": 50.0, "quoted_at": 20},
            ],
            app_requests=[
                {"endpoint": "predict", "coin": "aaa", "received_at": offset}
                for offset in (-1e6, -0.5, 0, 10, 20)
            ],
            predictions=[{"id": 7}],
        )
        for _ in range(2):
            responses_df = requests.serve_forecast_requests(spark, data, out)
            assert collect_column(responses_df, "status") == [
                "no_data",
                "insufficient",
                "ok",
                "ok",
                "ok",
            ]
            assert collect_column(responses_df, "current_price") == [
                None,
                None,
                60,
                2 * 86.5,
                2 * 50,
            ]
        ledger = collect_by_key(
            open_ledger_table(spark, data, out, "predictions").read(), "id"
        )
        recorded_at = {row["request_id"]: row["created_at"] for row in ledger.values()}
        assert recorded_at == {
            None: timestamp_at(0),
            3: timestamp_at(0),
            4: timestamp_at(10),
            5: timestamp_at(20),
        }
        assert len(ledger) == 4

    def test_hourly_step_limit_is_configurable(self, spark, make_data):
        app_requests = [
            {
                "endpoint": "predict",
                "coin": "AAA",
                "timeframe": "hourly",
                "steps": steps,
            }
            for steps in (23, 24)
        ]
        validated_df = requests.validate_forecast_requests(
            spark, make_data(coins=[{"symbol": "AAA"}], app_requests=app_requests), 23
        )
        assert collect_column(validated_df, "reject_reason") == [None, "bad_steps"]

    def test_grading_updates_only_is_correct_column(self, spark, small, out):
        ledger = open_ledger_table(spark, small, out, "predictions")
        original_rows = collect_rows(ledger.read().drop("is_correct"))
        for _ in range(2):
            grades = collect_rows(
                outcomes.grade_predictions(spark, small, out).select("id", "is_correct")
            )
            assert {row["is_correct"] for row in grades} == {0, 1, None}
            assert_same_rows(ledger.read().select("id", "is_correct"), grades)
            assert_same_rows(ledger.read().drop("is_correct"), original_rows)


class TestMarket:
    def test_price_refresh_uses_single_provider_snapshot(self, spark, make_data):
        tickers = [
            ("NEW-USDT", "n/a"),
            ("NEW-USDT", "2"),
            ("NEW-USDT", "3"),
            ("AAA-USDT", "4"),
            ("CCC-USDT", 0),
        ]
        nested_body = json.dumps(
            {
                "data": {
                    "ticker": [
                        {"symbol": symbol, "last": last} for symbol, last in tickers
                    ]
                }
            }
        )
        flat_body = json.dumps(
            [
                {"symbol": f"{coin}USDT", "price": price}
                for coin, price in (("BBB", 5), ("BBB", 6), ("NEW", 7))
            ]
        )
        responses = [
            (1, "feed1", nested_body),
            (1, "feed2", flat_body),
            (2, "feed1", nested_body[:-1]),
            (2, "feed2", flat_body),
        ]
        data = make_data(
            coins=[
                {"symbol": "AAA", "exchange_symbol": "NEW"},
                {"symbol": "BBB"},
                {"symbol": "CCC"},
            ],
            api_responses=[
                {
                    "kind": "tickers",
                    "run_id": run_id,
                    "provider": provider,
                    "body": body,
                }
                for run_id, provider, body in responses
            ],
        )
        prices = {
            key: row["usdt"]
            for key, row in collect_by_key(
                exchange.price_board(spark, data), "run_id", "symbol"
            ).items()
        }
        assert prices == {(1, "AAA"): 2, (2, "BBB"): 6}
        assert_same_rows(
            exchange.normalize_tickers(spark, data),
            run_reference_sql(data, "normalize_tickers"),
        )

    def test_provider_priority_takes_precedence_over_quote_recency(
        self, spark, make_data
    ):
        quote_attempts = [
            ("feed1", None, 50),
            ("feed2", 2.0, 1),
            ("feed2", -1.0, 2),
            ("feed3", 3.0, 59),
            ("testnet", NAN, 0),
        ]
        data = make_data(
            quotes=[
                {"provider": provider, "price": price, "quoted_at": offset}
                for provider, price, offset in quote_attempts
            ]
        )
        selected_by_mode = {
            row["mode"]: (row["attempts"], row["price"])
            for row in collect_rows(quotes.quote_failover(spark, data))
        }
        assert selected_by_mode == {"live": (4, 2.0), "testnet": (1, None)}


class TestOrders:
    QUOTES = [
        {"provider": "testnet", "price": 1.0},
        {"provider": "feed1", "price": 1.0},
    ]

    def test_accepts_smaller_order_after_rejection(self, spark, make_data):
        data = make_data(
            quotes=self.QUOTES,
            app_requests=[order(q) for q in (250, 250.01, 250, 250, 200, 100, 50)],
        )
        decisions_df = limits.order_limits(spark, data)
        assert [
            d for d in collect_column(decisions_df, "decision") if d != "accepted"
        ] == ["order_limit", "daily_limit"]
        assert collect_column(decisions_df, "spent_after") == [
            250,
            250,
            500,
            750,
            950,
            950,
            1000,
        ]

    def test_limits_are_exact_when_user_orders_span_multiple_batches(
        self, spark, make_data
    ):
        quantities = [0.001 if n % 5 else n % 300 + 1 for n in range(2500)]
        spent, expected = 0.0, []
        for quantity in quantities:
            spent += quantity if quantity <= 250 and spent + quantity <= 1000 else 0
            expected.append(spent)
        data = make_data(
            quotes=self.QUOTES,
            app_requests=[order(quantity) for quantity in quantities],
        )
        assert (
            collect_column(limits.order_limits(spark, data), "spent_after") == expected
        )

    def test_execution_charges_filled_notional_to_budget_and_is_idempotent(
        self, spark, make_data, out
    ):
        def make_fill_report(notional):
            return json.dumps(
                {"orderId": 1, "executedQty": "2", "cummulativeQuoteQty": notional}
            )

        order_requests = [
            order(100, report='{"code": -1}'),
            order(100, report=make_fill_report("10")),
            order(90, report=make_fill_report(95)),
        ]
        data = make_data(
            quotes=self.QUOTES,
            trades=[{"user_id": "u", "notional_value": 900.0, "created_at": 80_000}],
            app_requests=[
                *order_requests,
                order(1, report=make_fill_report(1)),
                order(1, report=make_fill_report(1), exchange_mode="live"),
            ],
        )
        for _ in range(2):
            executed_df = limits.execute_exchange_orders(spark, data, out)
            assert collect_column(executed_df, "outcome") == [
                "refused",
                "booked",
                "booked",
                "daily_limit",
                "invalid",
            ]
        ledger = collect_by_key(
            open_ledger_table(spark, data, out, "trades").read(), "id"
        )
        booked_trades = sorted(
            (row["notional_value"], row["executed_price"]) for row in ledger.values()
        )
        assert booked_trades == [(10, 5), (95, 47.5), (900, None)]

    def test_paper_orders_have_no_limit_and_are_booked_once(
        self, spark, make_data, out
    ):
        order_requests = [
            order(9000, endpoint="paper"),
            order(0, endpoint="paper"),
            order(1, endpoint="paper", received_at=-1),
        ]
        data = make_data(
            quotes=[{"price": 2.0}, {"provider": "testnet", "price": 1.0}],
            app_requests=order_requests,
        )
        for _ in range(2):
            booked_df = orders.book_paper_orders(spark, data, out)
            assert collect_column(booked_df, "outcome") == [
                "booked",
                "quantity_not_positive",
                "no_quote",
            ]
        (trade,) = collect_rows(open_ledger_table(spark, data, out, "trades").read())
        assert (trade["notional_value"], trade["mode"], trade["status"]) == (
            18_000,
            "paper",
            "filled",
        )

    def test_live_trading_can_be_enabled(self, spark, make_data):
        data = make_data(
            app_requests=[
                order(1, exchange_mode=""),
                order(1),
                order(1, exchange_mode="", symbol="AAAUSDT\n"),
            ]
        )
        reasons = collect_column(
            orders.validate_orders(spark, data, ["live"]), "reject_reason"
        )
        assert reasons == [None, "mode_disabled", "bad_symbol"]


class TestAccounts:
    # The account and its password hash are synthetic test data.
    STORED = {
        "id": "old",
        "email": "old@a.example",
        "name": "Old",
        "avatar": "a.png",
        "password_hash": "made-up-hash",
    }

    def test_rejected_registration_does_not_reserve_email_and_rerun_is_idempotent(
        self, spark, make_data, out
    ):
        attempts = [
            ("new@a.example", 5),
            ("\tNEW@a.example ", 6),
            ("new@a.example", 6),
            ("old@a.example", 9),
            ("a@b.", 9),
            (None, 9),
        ]
        app_requests = [
            {"endpoint": "register", "email": email, "password_length": length}
            for email, length in attempts
        ]
        data = make_data(app_users=[self.STORED], app_requests=app_requests)
        registrations_df = sign_ups.register_users(spark, data, out)
        assert collect_column(registrations_df, "outcome") == [
            "short_password",
            "created",
            "exists",
            "exists",
            "bad_email",
            "missing",
        ]
        assert "created" not in collect_column(
            sign_ups.register_users(spark, data, out), "outcome"
        )

        users = collect_by_key(
            sign_ups.open_user_table(spark, data, out).read(), "email"
        )
        new_user = users.pop("new@a.example")
        assert (
            re.fullmatch("user_[0-9a-f]{12}", new_user["id"])
            and new_user["id"] == collect_column(registrations_df, "user_id")[1]
        )
        assert (new_user["name"], new_user["provider"], new_user["last_login"]) == (
            "new",
            "email",
            new_user["created_at"],
        )
        assert list(users.values()) == [
            row | {"created_by": None}
            for row in collect_rows(load(spark, data, "app_users"))
        ]

    def test_google_upsert_preserves_ids_and_password_hashes(
        self, spark, make_data, out
    ):
        sign_ins = [
            ("old@a.example", "x"),
            ("b@a.example", "outside"),
            ("c@a.example", "outside"),
            ("d@a.example", "old"),
        ]
        app_requests = [
            {"endpoint": "google", "email": email, "user_id": user_id, "name": ""}
            for email, user_id in sign_ins
        ]
        data = make_data(app_users=[self.STORED], app_requests=app_requests)
        assert (
            "password_hash"
            not in sign_ups.upsert_google_users(spark, data, out).columns
        )

        table = sign_ups.open_user_table(spark, data, out)
        users = collect_by_key(table.read(), "id")
        assert len(users) == 4 and users["old"].items() >= self.STORED.items()
        assert (users["outside"]["email"], users["outside"]["name"]) == (
            "b@a.example",
            "Google User",
        )
        sign_ups.upsert_google_users(spark, data, out)
        assert collect_by_key(table.read(), "id") == users

    def test_profile_export_contains_only_allowlisted_fields(
        self, spark, make_data, out
    ):
        profiles.profile_export(
            spark, make_data(app_users=[self.STORED | {"created_at": 0.000001}]), out
        )
        (document,) = [
            json.loads(path.read_text()) for path in Path(out).rglob("*.json")
        ]
        assert list(document) == ["profile", "exportedAt", "dataTypes"]
        assert document["profile"] == {
            "id": "old",
            "name": "Old",
            "email": "old@a.example",
            "provider": None,
            "createdAt": "2026-01-01T00:00:00.000001Z",
            "lastLogin": None,
        }


class TestCounters:
    def test_counter_reset_counts_as_increase_from_zero(self, spark, make_data):
        counter_values = {0: 10, 5: 20, 10: 5, 65: 15}
        data = make_data(
            metric_scrapes=[
                {"scraped_at": t, "body": f"http_requests_total {v}"}
                for t, v in counter_values.items()
            ]
        )
        rates_df = rates.request_rates(spark, data)
        assert collect_column(rates_df, "rate_5m", "scraped_at") == approx(
            [0, 10 / 300, 15 / 300, 25 / 300]
        )
        assert collect_column(rates_df, "rate_1m", "scraped_at")[-1] == approx(15 / 60)

    @pytest.mark.parametrize(
        ("counts", "p95"),
        [
            ({"0.1": 50, "0.5": 90, "1": 100, "+Inf": 100}, 0.75),
            ({"0.5": 1, "+Inf": 100}, 0.5),
            ({"+Inf": 3}, None),
        ],
    )
    def test_p95_is_interpolated_within_histogram_bucket(
        self, spark, make_data, counts, p95
    ):
        def make_scrape_body(factor):
            return "\n".join(
                f'http_request_duration_seconds_bucket{{le="{le}"}} {n * factor}'
                for le, n in counts.items()
            )

        data = make_data(
            metric_scrapes=[
                {"scraped_at": 5, "body": make_scrape_body(0)},
                {"scraped_at": 60, "body": make_scrape_body(1)},
            ]
        )
        p95_by_window = {
            row["window_end"]: row["p95_seconds"]
            for row in collect_rows(rates.latency_p95(spark, data))
        }
        assert p95_by_window == {
            timestamp_at(60 * minute): approx(p95) for minute in range(1, 6)
        }

    def test_parses_duplicate_labels_and_values_with_commas(self, spark, make_data):
        body = '# note 1\n a{k="1",x="a, b=",k=""}\t2e1 \r\nb NaN\nb 1 2\nc{k="}"} 1\nd -.5'
        samples_df = snapshots.metric_samples(
            spark, make_data(metric_scrapes=[{"scraped_at": 0, "body": body}] * 2)
        )
        assert {
            line_no: (row["labels"], row["value"])
            for line_no, row in collect_by_key(samples_df, "line_no").items()
        } == {
            2: ({"k": "", "x": "a, b="}, 20),
            6: ({}, -0.5),
        }
