"""Tests for the contents and shuffle cost of the price histories attached to forecast requests."""

import numpy as np

from tests.support import NOW, collect_by_key, make_flat_candle, collect_task_metrics
from wickline.domain import CONTEXT_SIZE, HOUR
from wickline.plans.forecasting.requests import answer_requests, get_forecast_requests
from wickline.plans.market.quote_book import QuoteBook
from wickline.sources.inputs import load, load_closes_by_month


def test_shuffles_only_requested_histories(spark, make_data, setting):
    setting("spark.sql.shuffle.partitions", "64")
    prices = np.random.default_rng(0).uniform(1, 2, 3_000).tolist()
    available_candle_counts = [0, 59, 60, 100, 101, 1_500, 1_500, 3_000]
    data = make_data(
        ohlcv=[
            make_flat_candle(price, ts=NOW + step * HOUR)
            for step, price in enumerate(prices)
        ],
        app_requests=[
            {"endpoint": "predict", "coin": "AAA", "received_at": n * HOUR - 1}
            for n in available_candle_counts
        ],
    )
    requests_df = get_forecast_requests(
        load(spark, data, "app_requests"), "received_at"
    ).fillna({"timeframe": "hourly"})
    closes = load_closes_by_month(spark, data)
    quote_book = QuoteBook.open(spark, data, None)
    responses = {}

    def collect_responses():
        responses.update(
            collect_by_key(
                answer_requests(requests_df, closes, quote_book, with_history=True),
                "request_id",
            )
        )

    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in collect_task_metrics(spark, collect_responses)
    )
    expected = [
        prices[:n][-CONTEXT_SIZE:] if n >= 60 else None for n in available_candle_counts
    ]
    assert [
        responses[request_id]["history"] for request_id in sorted(responses)
    ] == expected
    assert shuffle_bytes < 0.5 * len(prices) * CONTEXT_SIZE * 8
