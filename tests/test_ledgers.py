"""Test that ledger appends are incremental, idempotent and crash-safe."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOW,
    SimulatedCrash,
    assert_same_rows,
    run_reference_sql,
    measure_row_metrics,
)
from wickline.domain import DAY
from wickline.plans.ledgers import open_ledger_table, append_new_entries
from wickline.plans.trading.limits import execute_exchange_orders, order_limits
from wickline.sources import maintained

SECONDS_PER_REQUEST = 100


def make_ledger_entries(spark, *id_ranges):
    ids = F.explode(
        F.concat(
            *[
                F.sequence(F.lit(id_range.start), F.lit(id_range.stop - 1))
                for id_range in id_ranges
            ]
        )
    )
    requests_df = (
        spark.range(1)
        .select(ids.alias("n"))
        .select(F.col("n").cast("long").alias("request_id"))
    )
    return requests_df.withColumn(
        "created_at",
        F.timestamp_seconds(NOW + F.col("request_id") * SECONDS_PER_REQUEST),
    )


def is_consistent(ledger, expected_count):
    counts = (
        ledger.read()
        .selectExpr("count(*)", "count(DISTINCT id)", "count(DISTINCT request_id)")
        .first()
    )
    return set(counts) == {expected_count}


def test_small_append_does_not_scan_or_shuffle_full_ledger(spark, out, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    ledger = maintained.get_ledger_table(spark, out, "trades")
    append_new_entries(ledger, make_ledger_entries(spark, range(400_000)))
    existing_files = set(Path(out).glob("trades/**/*.parquet"))

    overlapping_batch_df = make_ledger_entries(
        spark, range(7, 8), range(399_999, 400_010)
    )
    metrics = measure_row_metrics(
        spark, lambda: append_new_entries(ledger, overlapping_batch_df)
    )
    assert metrics.shuffled < 200 and metrics.read < 2 * 30 * DAY / SECONDS_PER_REQUEST
    assert (
        is_consistent(ledger, 400_010)
        and len(set(Path(out).glob("trades/**/*.parquet")) - existing_files) == 1
    )


def test_replay_writes_no_new_files(spark, out):
    append_new_entries(
        maintained.get_ledger_table(spark, out, "trades"),
        make_ledger_entries(spark, range(50)),
    )
    existing_paths = set(Path(out).rglob("*"))
    append_new_entries(
        maintained.get_ledger_table(spark, out, "trades"),
        make_ledger_entries(spark, range(50)),
    )
    assert set(Path(out).rglob("*")) == existing_paths


@pytest.mark.parametrize("table", ["trades_highest_id", "trades"])
def test_ids_stay_unique_after_crash(spark, out, stop_at, table):
    ledger = maintained.get_ledger_table(spark, out, "trades")
    ledger.replace(
        make_ledger_entries(spark, range(5)).withColumn(
            "id", F.col("request_id") * 70_000
        )
    )
    stop_at(table)
    with pytest.raises(SimulatedCrash):
        append_new_entries(ledger, make_ledger_entries(spark, range(20)))
    assert is_consistent(ledger, 5)
    for id_range in (range(20, 30), range(30)):
        append_new_entries(
            maintained.get_ledger_table(spark, out, "trades"),
            make_ledger_entries(spark, id_range),
        )
    assert (
        is_consistent(ledger, 30)
        and ledger.read().filter("request_id >= 5 AND id <= 280000").isEmpty()
    )


class TestOpeningBudgets:
    HISTORY = 20_000

    @pytest.fixture
    def data(self, make_data):
        """Create two noon orders, years of other users' past trades, and the user's own trades at both day boundaries."""
        past_trades = [
            {"user_id": f"u{n}", "created_at": -40 * DAY - n * 3_000}
            for n in range(self.HISTORY)
        ]
        boundary_notionals = {-0.001: 500.0, 0: 300.0, DAY - 0.001: 400.0, DAY: 500.0}
        user_trades = [
            {"user_id": "u", "created_at": ts, "notional_value": value}
            for ts, value in boundary_notionals.items()
        ]
        order = {
            "endpoint": "order",
            "user_id": "u",
            "symbol": "AAAUSDT",
            "side": "buy",
            "quantity": "2",
        }
        report = '{"orderId": 1, "executedQty": "2", "cummulativeQuoteQty": "200"}'
        order |= {
            "exchange_mode": "testnet",
            "confirm_live": True,
            "received_at": DAY / 2,
            "report": report,
        }
        return make_data(
            trades=past_trades + user_trades,
            app_requests=[order] * 2,
            quotes=[{"provider": "testnet", "price": 100.0}],
        )

    def test_aggregates_only_trades_on_order_date(self, spark, data):
        assert (
            measure_row_metrics(
                spark, lambda: order_limits(spark, data).collect()
            ).shuffled
            < 100
        )
        decisions_df = order_limits(spark, data)
        assert sorted(decisions_df.select("decision", "spent_after").collect()) == [
            ("accepted", 900),
            ("daily_limit", 900),
        ]

    def test_booking_reads_only_ledger_partitions_for_order_months(
        self, spark, data, out
    ):
        open_ledger_table(spark, data, out, "trades")
        assert_same_rows(
            execute_exchange_orders(spark, data, out),
            run_reference_sql(data, "execute_exchange_orders"),
        )
        metrics = measure_row_metrics(
            spark, lambda: execute_exchange_orders(spark, data, out).collect()
        )
        assert metrics.shuffled < 100 and metrics.read < self.HISTORY / 100
