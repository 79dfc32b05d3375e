"""Tests for jobs that consume the persisted output of upstream jobs."""

import json
import re
from dataclasses import dataclass, field

from pytest import approx

from tests.support import NOW, make_flat_candle, collect_rows
from tests.test_models import candles
from wickline.cli import main
from wickline.domain import HOUR
from wickline.plans import cycles
from wickline.plans.accounts.profiles import recent_predictions, user_stats
from wickline.plans.candles import archive
from wickline.plans.forecasting.learned import forecast_with_models
from wickline.plans.forecasting.requests import answer_requests_with_models
from wickline.plans.monitoring import features, quality
from wickline.sources.history_pages import RecordedPages
from wickline.sources.inputs import StatefulDataDir, load


def make_served_candles(closes, end=NOW - HOUR, step=HOUR, **overrides):
    return [
        make_flat_candle(close, ts=end - lag * step, **overrides)
        for lag, close in enumerate(reversed(closes))
    ]


def test_user_reports_include_served_predictions_and_booked_trades(
    spark, make_data, out, tmp_path
):
    report = json.dumps({"orderId": 1, "executedQty": "2", "cummulativeQuoteQty": "20"})
    order = {
        "endpoint": "order",
        "symbol": "aaausdt",
        "side": "buy",
        "quantity": "2",
        "report": report,
    }
    requests = [
        {"endpoint": "predict", "coin": "AAA"},
        order | {"exchange_mode": "testnet", "confirm_live": True},
    ]
    data = make_data(
        ohlcv=make_served_candles([5.0] * 60),
        quotes=[{"provider": "testnet", "price": 10.0}],
        app_requests=[request | {"user_id": "u"} for request in requests],
        predictions=[{"user_id": "u", "coin": "OLD", "confidence": 50}],
        trades=[{"user_id": "u", "symbol": "OLDUSDT", "notional_value": 1.0}],
    )
    for _ in range(2):
        (user,) = collect_rows(cycles.book_and_report_users(spark, data, out))
        assert list(user.values()) == [
            "u",
            1,
            2,
            72,
            ["AAA", "OLD"],
            1,
            2,
            21,
            ["AAAUSDT", "OLDUSDT"],
        ]
    assert user_stats(spark, data).first().total_predictions == 1
    assert recent_predictions(spark, StatefulDataDir(data, out)).count() == 2
    assert (
        main(
            ["recent_trades", data, "--state-dir", out, "--save", f"{tmp_path}/trades"],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/trades").count() == 2


@dataclass(frozen=True)
class PageSourceSpy(RecordedPages):
    asked: list = field(default_factory=list)

    def pages(self, cursors):
        pages_df = super().pages(cursors)
        self.asked.extend(row.to_ts for row in pages_df.collect())
        return pages_df
