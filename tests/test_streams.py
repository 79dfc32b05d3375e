"""Tests that streaming matches sequential processing across micro-batch boundaries, redeliveries and crashes."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.rough_data import write_dirty_copy
from tests.support import (
    NOW,
    assert_same_rows,
    collect_by_key,
    run_duckdb,
    make_provider_page,
    make_flat_candle,
    collect_rows,
    run_reference_sql,
)
from wickline.domain import DAY, HOUR, PRICES, TIMEFRAMES
from wickline.expected import expected_sql
from wickline.sources.inputs import load
from wickline.streaming.candles import CandleSync, HourlyBars, stream_candle_sync
from wickline.streaming.prices import PriceBoard, stream_price_board
from wickline.streaming.requests import LastLogins
from wickline.streaming.traffic import RequestRate


def apply_polls_sequentially(data_dir: str) -> list[dict]:
    """Return the expected serving table rows by applying polls one at a time."""
    table = {}
    for row in run_duckdb(
        data_dir,
        "SELECT coin, timeframe, ts, open, high, low, close, NULL AS response_id FROM ohlcv",
    ):
        table.setdefault((row["coin"], row["timeframe"]), {})[row["ts"]] = row
    coin_by_pair = {
        f"{row['symbol']}-INR": row["symbol"]
        for row in run_duckdb(data_dir, "SELECT symbol FROM coins")
    }
    cursors = {}
    for record in run_duckdb(
        data_dir,
        f"FROM ({expected_sql('page_records')}) WHERE kind = 'sync' AND valid ORDER BY response_id, position",
    ):
        if record["subject"] in coin_by_pair and record["timeframe"] in TIMEFRAMES:
            coin = coin_by_pair[record["subject"]]
            series = table.setdefault((coin, record["timeframe"]), {})
            cursor = cursors.setdefault(
                record["response_id"],
                max(series) if len(series) > 65 else NOW - 100 * DAY,
            )
            if record["ts"] > cursor:
                series[record["ts"]] = {"coin": coin} | {
                    name: record[name]
                    for name in ("timeframe", "ts", *PRICES, "response_id")
                }
    return [row for series in table.values() for row in series.values()]


@pytest.mark.parametrize("rough", [False, True])
def test_candle_sync_on_sample_data(spark, medium, tmp_path, rough):
    data_dir = write_dirty_copy(medium, tmp_path) if rough else medium
    assert_same_rows(
        stream_candle_sync(spark, data_dir), apply_polls_sequentially(data_dir)
    )


@pytest.mark.parametrize("deliveries", [1, 4])
def test_switch_to_incremental_cursor_is_independent_of_batch_boundaries(
    spark, make_data, deliveries
):
    rng = random.Random(deliveries)
    lengths = {"NEW": 0, "SHORT": 50, "EDGE": 65, "LONG": 66}
    timestamps = [NOW - hour * HOUR for hour in range(150)] + [NOW - 101 * DAY]
    polls = [
        {
            "subject": f"{coin}-INR",
            "body": make_provider_page(
                (rng.choice(timestamps), rng.random()) for _ in range(12)
            ),
        }
        for coin in rng.choices([*lengths, "UNLISTED"], k=80)
    ]
    data_dir = make_data(
        coins=[{"symbol": coin} for coin in lengths],
        ohlcv=[
            make_flat_candle(1.0, coin=coin, ts=ts)
            for coin, length in lengths.items()
            for ts in timestamps[40 : 40 + length]
        ],
        api_responses=[
            poll | {"kind": "sync", "timeframe": "hourly"} for poll in polls
        ],
    )
    stream = CandleSync(spark, data_dir)
    stream.replay(load(spark, data_dir, "api_responses"), deliveries)
    assert_same_rows(stream.result(), apply_polls_sequentially(data_dir))


@pytest.mark.parametrize(
    ("kind", "last_table", "statement"),
    [
        (CandleSync, "ohlcv", None),
        (HourlyBars, "counted_quotes", "stream_hourly_bars"),
        (PriceBoard, "price_board", "stream_price_board"),
        (LastLogins, "app_users", "stream_last_logins"),
        (RequestRate, "request_counters", "stream_request_rate"),
    ],
)
def test_redelivery_after_mid_batch_crash_is_idempotent(
    spark, small, out, stop_at, kind, last_table, statement
):
    stream = kind(spark, small, out)
    source_df = load(spark, small, kind.source)
    stop_at(last_table, nth=2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        stream.replay(source_df)

    restarted_stream = kind(spark, small, out)
    restarted_stream.replay(source_df, deliveries=1)
    assert_same_rows(
        restarted_stream.result(),
        (
            run_reference_sql(small, statement)
            if statement
            else apply_polls_sequentially(small)
        ),
    )


def run_micro_batches(stream, key_expr, *batches):
    """Replay one micro-batch per list of ``key_expr`` values in ``batches`` and return the stream's result."""
    for batch_keys in batches:
        stream.replay(
            stream.load(stream.source).filter(F.expr(key_expr).isin(batch_keys)),
            deliveries=1,
        )
    return stream.result()


def test_late_scrapes_update_affected_windows(spark, make_data):
    readings = {1: 7, 5: 0, 10: 100, 15: 10, 70: 5, 400: 50}
    scrapes = [
        {"scraped_at": offset, "body": f"http_requests_total {value}"}
        for offset, value in readings.items()
    ]
    data_dir = make_data(metric_scrapes=scrapes)
    rates_df = run_micro_batches(
        RequestRate(spark, data_dir),
        f"bigint(scraped_at) - {NOW}",
        [5, 400],
        [15],
        [10, 70, 400],
        [1],
    )
    assert_same_rows(rates_df, run_reference_sql(data_dir, "stream_request_rate"))
    assert rates_df.orderBy("window_end").first().requests == 110


def test_late_poll_fills_gap_without_overwriting_newer_data(spark, make_data):
    bodies = [
        make_provider_page([(NOW - HOUR, 1.0), (NOW, 1.0)]),
        make_provider_page([(NOW, 2.0)]),
    ]
    polls = [
        {"kind": "sync", "subject": "AAA-INR", "timeframe": "hourly", "body": body}
        for body in bodies
    ]
    stream = CandleSync(
        spark, make_data(coins=[{"symbol": "AAA"}], api_responses=polls)
    )
    closes = {
        ts: row["close"]
        for ts, row in collect_by_key(
            run_micro_batches(stream, "response_id", [2], [1]), "ts"
        ).items()
    }
    assert closes == {NOW - HOUR: 1, NOW: 2}


def test_price_board_limits_state_partitions_and_preserves_session_config(
    spark, make_data, out, setting
):
    setting("spark.sql.shuffle.partitions", "5000")
    data_dir = make_data(
        coins=[{"symbol": "AAA"}],
        quotes=[{"price": 2.0, "quoted_at": 9}, {"price": 3.0, "quoted_at": 1}],
    )
    assert [
        row["inr"] for row in collect_rows(stream_price_board(spark, data_dir, out))
    ] == [2 * 86.5]
    assert (
        len(list(Path(out).glob("streams/*/checkpoint/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
