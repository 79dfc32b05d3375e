"""Tests for stateful streams that keep budgets and price buffers in Spark's state store."""

import random
from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOW,
    SimulatedCrash,
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    run_reference_sql,
)
from tests.test_streams import run_micro_batches
from wickline.domain import DAY
from wickline.sources import files
from wickline.sources.inputs import load
from wickline.streaming import keyed_state
from wickline.streaming.orders import OrderLimits


def order(request_id, quantity=1, **overrides):
    defaults = {
        "endpoint": "order",
        "user_id": "u",
        "symbol": "AAAUSDT",
        "side": "buy",
        "confirm_live": True,
    }
    return defaults | {"request_id": request_id, "quantity": str(quantity)} | overrides


def read_state_store(stream, query_name):
    return (
        stream.spark.read.format("statestore")
        .load(f"{stream.folder}/{query_name}")
        .select("key.*", "value.*")
    )


def delete_last_commit(stream, query_name):
    """Delete the latest checkpoint commit to simulate a crash just after the sink wrote the last batch."""
    commits_dir = Path(stream.folder, query_name, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}"),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


def test_enforces_budget_across_chunks_without_concatenating_or_sorting_dataframes(
    monkeypatch,
):
    chunks = [
        pd.DataFrame({"request_id": ids, "notional": 200.0, "opening": 500.0})
        for ids in ([2**62 + 1, 2], [1])
    ]
    state = Mock(hasTimedOut=False, exists=False, getCurrentWatermarkMs=lambda: 0)
    monkeypatch.delattr(pd, "concat")
    monkeypatch.setattr(pd.DataFrame, "sort_values", None)
    (decisions_pdf,) = keyed_state.decide_orders(
        ("u", "live", 7), iter(chunks), state, 250, 1000
    )
    assert decisions_pdf[["request_id", "decision", "spent_after"]].values.tolist() == [
        [1, "accepted", 700],
        [2, "accepted", 900],
        [2**62 + 1, "daily_limit", 900],
    ]
    state.update.assert_called_once_with((900,))


class TestOrderLimits:
    def test_late_orders_cannot_exceed_budget(self, spark, make_data):
        orders = [order(request_id) for request_id in (1, 2, 3, 10, 11, 12, 13)]
        stream = OrderLimits(
            spark, make_data(app_requests=orders, quotes=[{"price": 250.0}])
        )
        decisions_df = run_micro_batches(
            stream, "request_id", [10], [1, 2, 3], [10, 11, 12, 13]
        )
        assert sorted(
            collect_by_key(decisions_df.where("decision = 'accepted'"), "request_id")
        ) == [1, 2, 3, 10]
        assert decisions_df.count() == 7 and not spark.streams.active
        assert read_state_store(stream, "budgets").select(
            "user_id", "groupState.spent"
        ).collect() == [("u", 1000)]

    def test_expired_budget_is_evicted_from_state_and_restored_by_late_order(
        self, spark, make_data
    ):
        later_orders = [
            order(request_id, received_at=30 * DAY) for request_id in (3, 4)
        ]
        data = make_data(
            app_requests=[
                order(1, 2),
                order(2, 2),
                *later_orders,
                order(5, 2),
                order(6, 1),
            ],
            quotes=[{"price": 100.0}],
            trades=[{"user_id": "u", "mode": "live", "notional_value": 450.0}],
        )
        stream = OrderLimits(spark, data)
        run_micro_batches(stream, "request_id", [1, 2, 3], [4])
        assert [row.day for row in read_state_store(stream, "budgets").collect()] == [
            NOW // DAY + 30
        ]
        decisions = collect_by_key(
            run_micro_batches(stream, "request_id", [5, 6]), "request_id"
        )
        assert (decisions[5]["decision"], decisions[6]["spent_after"]) == (
            "daily_limit",
            950,
        )
        assert_same_rows(
            list(decisions.values()), run_reference_sql(data, "stream_order_limits")
        )

    def test_restart_and_micro_batch_prune_decision_partitions_of_other_days(
        self, spark, make_data, out
    ):
        orders = [order(1, received_at=-0.5), order(2), order(3, received_at=DAY - 0.5)]
        data = make_data(
            app_requests=orders, quotes=[{"price": 100.0, "quoted_at": -DAY}]
        )
        stream = OrderLimits(spark, data, out)
        run_micro_batches(stream, "request_id", [1, 2])
        (yesterday_file,) = Path(out).glob(
            f"order_decisions/trade_date={timestamp_at(-1).date()}/*.parquet"
        )
        # Deliberately corrupt the file so that any attempt to read it fails.
        yesterday_file.write_bytes(b"damaged")
        today_df = run_micro_batches(stream, "request_id", [2, 3]).where(
            f"trade_date = '{timestamp_at(0).date()}'"
        )
        assert sorted(today_df.select("request_id", "spent_after").collect()) == [
            (2, 100),
            (3, 200),
        ]

    def test_hot_budget_key_is_processed_in_bounded_waves_and_recovers_from_crash(
        self, spark, make_data, out, monkeypatch
    ):
        rng = random.Random(0)
        original_move = files.move
        original_decide_orders = keyed_state.decide_orders
        orders = [
            order(n, rng.choice([0.1, 3, 90, 251]), user_id=f"u{n % 3 and n}")
            for n in range(300)
        ]
        data = make_data(
            app_requests=rng.sample(orders, len(orders)), quotes=[{"price": 1.0}]
        )

        def decide_with_row_limit(budget_key, chunks, state, **limits):
            chunks = list(chunks)
            if sum(map(len, chunks)) > 40:
                raise MemoryError("more than a wave")
            return original_decide_orders(budget_key, chunks, state, **limits)

        def move_or_crash(spark, source, target):
            if source.endswith("wave=2"):
                raise SimulatedCrash("stopped by the test")
            original_move(spark, source, target)

        monkeypatch.setattr(keyed_state, "decide_orders", decide_with_row_limit)
        monkeypatch.setattr(files, "move", move_or_crash)
        stream = OrderLimits(spark, data, out, wave_orders=40)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            stream.replay(load(spark, data, "app_requests"), deliveries=1)
        assert stream.result().count() == 280
        delete_last_commit(stream, "budgets")

        monkeypatch.setattr(files, "move", original_move)
        restarted = OrderLimits(spark, data, out, wave_orders=40)
        restarted.replay(load(spark, data, "app_requests"), deliveries=1)
        assert_same_rows(
            restarted.result(), run_reference_sql(data, "stream_order_limits")
        )


class TestRollingForecast:

    def test_prefilters_skewed_series_before_shuffle(self):
        chunks = [
            pd.DataFrame(
                {"symbol": "HOT", "ts": range(5_000), "seq": seq, "close": seq}
            )
            for seq in (2, 3, 1)
        ]
        (filtered_pdf,) = keyed_state.prefilter_closes(chunks, ["symbol"], 100)
        assert filtered_pdf["ts"].tolist() == list(range(4_900, 5_000)) and set(
            filtered_pdf["close"]
        ) == {3}
