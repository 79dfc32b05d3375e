"""Test that pricing a few orders or forecasting a few series avoids scanning the full history."""

import random
import re

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NAN,
    NOW,
    assert_same_rows,
    collect_by_key,
    plan_text,
    make_flat_candle,
    run_reference_sql,
)
from wickline.domain import DAY, HOUR
from wickline.plans.forecasting import reach
from wickline.plans.forecasting.current import forecast_all_series, forecast_context
from wickline.plans.forecasting.requests import chart_series, serve_forecast_requests
from wickline.plans.market.quote_book import QuoteBook, open_quote_index, update_index
from wickline.plans.market.quotes import live_quotes
from wickline.plans.trading.orders import price_orders
from wickline.sources.inputs import load
from wickline.sources.tables import REPLACE, REWRITE, list_committed_writes


def order(received_at, symbol="AAAUSDT", **overrides):
    return {
        "endpoint": "order",
        "symbol": symbol,
        "quantity": "2",
        "received_at": received_at,
    } | overrides


def make_predict_request(received_at, coin="LONG", timeframe="hourly"):
    return {
        "endpoint": "predict",
        "coin": coin,
        "timeframe": timeframe,
        "steps": 30,
        "received_at": received_at,
    }


def series(coin, count, timeframe="hourly", end=NOW, price=None):
    step = HOUR if timeframe == "hourly" else DAY
    return [
        make_flat_candle(
            price or 1.0 + n, coin=coin, timeframe=timeframe, ts=end - n * step
        )
        for n in range(count)
    ]


CANDLES = [
    *series("LONG", 20_000, end=NOW + 5 * HOUR),
    *series("LONG", 160, "daily"),
    *series("STALE", 300, end=NOW - 700 * DAY),
    *series("GAPS", 30),
    *series("GAPS", 500, end=NOW - 30 * HOUR, price=NAN),
    *series("GAPS", 30, end=NOW - 30 * DAY),
    *series("GAPS", 90, end=50 * HOUR),
]
COINS = [{"symbol": coin} for coin in ("LONG", "STALE", "GAPS", "NEW")]
QUOTES = [
    {"pair": "STALEUSDT", "quoted_at": -400 * DAY, "price": 7.0},
    *[
        {"pair": "LONGUSDT", "quoted_at": n * 600, "price": 20_000.0 + n}
        for n in range(-10_000, 10)
    ],
    {"pair": "GAPSUSDT", "quoted_at": -DAY, "price": 3.0},
    {"pair": "GAPSUSDT", "quoted_at": -60, "price": 4.0, "provider": "testnet"},
    {"pair": "GAPSUSDT", "quoted_at": -30, "price": NAN},
    {"pair": "USDINR", "quoted_at": -HOUR, "price": 90.0, "provider": "fx"},
]


class TestQuoteIndex:
    def test_pushes_down_both_time_bounds_and_finds_months_old_quote(
        self, spark, make_data, out, setting
    ):
        setting("spark.sql.maxMetadataStringLength", "5000")
        history = [
            (-200 * DAY, 1.0),
            (-90 * DAY, 2.0),
            (-90 * DAY + 5, NAN),
            (-DAY, None),
            (HOUR + 1, 3.0),
        ]
        data = make_data(
            app_requests=[order(HOUR)],
            quotes=[{"quoted_at": ts, "price": p} for ts, p in history],
        )
        priced_orders_df = price_orders(spark, data, out)
        pushed_filters = re.findall(
            r"quotes\.parquet.*PushedFilters: (.*)", plan_text(priced_orders_df)
        )
        assert pushed_filters and all(
            "GreaterThanOrEqual(quoted_at" in line for line in pushed_filters
        )
        assert all("LessThanOrEqual(quoted_at" in line for line in pushed_filters)
        assert [(row.quote_id, row.notional) for row in priced_orders_df.collect()] == [
            (2, 4.0)
        ]

    @pytest.mark.parametrize("indexed", [False, True])
    def test_prices_sparse_orders_from_few_candidate_quotes(
        self, spark, make_data, out, indexed
    ):
        rng = random.Random(1)
        pairs = ["AAAUSDT"] * 200 + ["RAREUSDT"]
        quotes = [
            {
                "pair": rng.choice(pairs),
                "provider": rng.choice(["feed1", "feed2", "testnet"]),
            }
            | {
                "quoted_at": rng.randrange(-1_500, 0) * HOUR,
                "price": rng.choice([None, 0.0, 1.0 + n, 2.0 + n]),
            }
            for n in range(5_000)
        ]
        order_times = [
            day * DAY + second
            for day in (-70, -40, -9, -1)
            for second in (-1, 0, 60, 5 * HOUR)
        ]
        modes = ("live", "testnet")
        orders = [
            order(ts, pair, exchange_mode=mode)
            for ts in order_times
            for pair in pairs[-2:]
            for mode in modes
        ]
        data = make_data(app_requests=orders, quotes=quotes)
        state_dir = out if indexed else None
        assert_same_rows(
            price_orders(spark, data, state_dir),
            run_reference_sql(data, "price_orders"),
        )
        quote_book = QuoteBook.open(spark, data, state_dir)
        assert (
            quote_book.current_for(
                load(spark, data, "app_requests"), "received_at"
            ).count()
            < 100
        )

    def test_updates_index_for_new_and_late_quotes_and_rebuilds_on_id_gap(
        self, spark, make_data, out
    ):
        times_by_id = {10: -40 * DAY, 20: 5, 30: -40 * DAY + 1, 40: 1, 15: 9}
        quotes = [
            {"quote_id": quote_id, "quoted_at": ts, "price": 1.0}
            for quote_id, ts in times_by_id.items()
        ]
        index = open_quote_index(spark, out)
        snapshots = []
        for n_quotes in (2, 2, 4, 5):
            update_index(
                index, load(spark, make_data(quotes=quotes[:n_quotes]), "quotes")
            )
            latest_write = list_committed_writes(spark, index.root)[0]
            snapshots.append(
                (
                    latest_write.number,
                    latest_write.mode,
                    sorted(row.last.quote_id for row in index.read().collect()),
                )
            )
        assert snapshots == [
            (1, REPLACE, [10, 20]),
            (1, REPLACE, [10, 20]),
            (2, REWRITE, [20, 30]),
            (3, REPLACE, [15, 30]),
        ]


class TestNewestFirst:
    @pytest.fixture
    def data(self, make_data):
        return make_data(coins=COINS, ohlcv=CANDLES, quotes=QUOTES)

    @pytest.mark.parametrize("as_of", [NOW, NOW - 690 * DAY])
    def test_stale_and_sparse_series_get_full_context_regardless_of_as_of(
        self, spark, data, as_of
    ):
        assert_same_rows(
            forecast_context(spark, data, as_of=as_of),
            run_reference_sql(data, "forecast_context"),
        )

    def test_scans_older_months_only_for_series_with_incomplete_context(
        self, spark, data, plans
    ):
        forecasts = collect_by_key(
            forecast_all_series(spark, data, coins="all"), "coin", "timeframe"
        )
        coin_filters = re.findall(
            r"ohlcv\.parquet.*In\(coin, \[(.*?)]", "\n".join(plans)
        )
        assert ["LONG" in coin_filter for coin_filter in coin_filters] == [
            True,
            False,
            False,
        ]
        assert_same_rows(
            list(forecasts.values()), run_reference_sql(data, "forecast_all_series")
        )

    def test_finds_live_price_in_last_hour_of_quotes(self, spark, data, plans):
        pairs_df = spark.createDataFrame([("LONGUSDT",)], "pair string")
        quotes_by_pair = collect_by_key(
            live_quotes(load(spark, data, "quotes"), pairs_df, NOW), "pair"
        )
        assert {pair: row["price"] for pair, row in quotes_by_pair.items()} == {
            "LONGUSDT": 20_009,
            "USDINR": 90,
        }
        scans = re.findall(r"quotes\.parquet.*PushedFilters: (.*)", "\n".join(plans))
        assert (
            len(scans) == 1
            and "GreaterThanOrEqual(quoted_at" in scans[0]
            and "In(pair" in scans[0]
        )


class TestForecastRequests:
    # One scan reads the closes before the first request and another reads those after it. Each may read the current
    # month's partitions, plus the daily partitions, since daily series need a longer lookback.
    IN_REACH = 2 * sum(
        row["ts"] >= NOW - NOW % (30 * DAY) or row["timeframe"] == "daily"
        for row in CANDLES
    )

    @pytest.fixture(autouse=True)
    def no_table_is_small(self, monkeypatch):
        monkeypatch.setattr(reach, "_SMALL_TABLE_BYTES", 0)

    def test_stale_sparse_and_unknown_series_match_full_history_reference(
        self, spark, make_data, out
    ):
        request_times = (-2 * DAY, -HOUR - 0.5, -HOUR, 0, 2 * HOUR)
        coins = ("LONG", "stale", "GAPS", "NEW", None)
        requests = [
            make_predict_request(ts, coin, timeframe)
            for ts in request_times
            for coin in coins
            for timeframe in ("hourly", "daily", "?")
        ]
        data = make_data(ohlcv=CANDLES, quotes=QUOTES, app_requests=requests)
        for state_dir in (None, out):
            assert_same_rows(
                serve_forecast_requests(spark, data, state_dir),
                run_reference_sql(data, "serve_forecast_requests"),
            )
        assert_same_rows(
            chart_series(spark, data), run_reference_sql(data, "chart_series")
        )

    def test_widely_spaced_requests_with_overlapping_context_match_full_history_reference(
        self, spark, make_data
    ):
        series_keys = [
            ("LONG", "hourly"),
            ("LONG", "daily"),
            ("STALE", "hourly"),
            ("GAPS", "hourly"),
        ]
        requests = [
            make_predict_request(ts, *key)
            for ts in (-45 * DAY, -45 * DAY + 3 * HOUR, 0)
            for key in series_keys
        ]
        data = make_data(
            ohlcv=CANDLES,
            quotes=QUOTES,
            app_requests=[*requests, make_predict_request(-710 * DAY, "STALE")],
        )
        assert_same_rows(
            serve_forecast_requests(spark, data),
            run_reference_sql(data, "serve_forecast_requests"),
        )
