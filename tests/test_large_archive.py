"""Tests for an archive with more series than partitions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_by_key,
    make_provider_page,
    make_flat_candle,
    run_reference_sql,
)
from wickline.plans.candles import archive
from wickline.plans.candles.refetching import refetch_archive
from wickline.sources import maintained

N_SERIES, MAX_FOLDERS = 200, 128


def make_stored_series(**overrides):
    return [
        make_flat_candle(2.0, symbol=f"S{n}", ts=ts, **overrides)
        for n in range(N_SERIES)
        for ts in (2, 1)
    ]


def assert_series_share_folders_in_time_order(spark, out):
    paths = [
        Path(uri.removeprefix("file://"))
        for uri in maintained.archive(spark, out).read().inputFiles()
    ]
    assert 1 < len({path.parent for path in paths}) <= MAX_FOLDERS
    partition_by_series = {}
    for path in paths:
        keys = [
            (row["symbol"], row["timeframe"], row["ts"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert keys == sorted(keys) and all(
            partition_by_series.setdefault(key[:2], path.parent) == path.parent
            for key in keys
        )


def test_merging_live_candles_preserves_other_series_in_partition(
    spark, make_data, out
):
    live_candles = [
        make_flat_candle(3.0, symbol=f"S{n}", ts=ts, layer="live")
        for n in range(0, N_SERIES, 7)
        for ts in (2, 3)
    ]
    data = make_data(stored_candles=make_stored_series() + live_candles)
    assert_same_rows(
        archive.archive_live_candles(spark, data, out),
        run_reference_sql(data, "archive_live_candles"),
    )
    assert_series_share_folders_in_time_order(spark, out)


def test_growing_archive_is_repartitioned_despite_crash(spark, out, stop_at):
    def make_series(count, close):
        return spark.range(count).selectExpr(
            "string(id) symbol", "'daily' timeframe", "1L ts", f"{close}d close"
        )

    table = maintained.archive(spark, out).seeded(make_series(3, 1))
    stale_handle = maintained.archive(spark, out)
    initial_df = table.read()
    stop_at("archive")
    with pytest.raises(SimulatedCrash):
        table.upsert(make_series(N_SERIES, 2))
    table.upsert(make_series(1, 5))
    assert sorted(row.close for row in table.read().collect()) == [1, 1, 5]

    table.upsert(make_series(N_SERIES, 2).filter("symbol != '2'"))
    stale_handle.upsert(make_series(2, 3))
    closes = {
        int(symbol): row["close"]
        for symbol, row in collect_by_key(table.read(), "symbol").items()
    }
    assert (
        closes == dict.fromkeys(range(N_SERIES), 2) | {0: 3, 1: 3, 2: 1}
        and initial_df.count() == 3
    )
    assert_series_share_folders_in_time_order(spark, out)


def test_refetch_replaces_only_target_series(spark, make_data, out):
    response = {
        "kind": "history",
        "subject": "S1-USD",
        "timeframe": "hourly",
        "to_ts": 99,
        "body": make_provider_page([(50, 1)]),
    }
    refetch_archive(
        spark,
        make_data(api_responses=[response], stored_candles=make_stored_series()),
        out,
    )
    expected = {
        (row["symbol"], row["ts"])
        for row in make_stored_series()
        if row["symbol"] != "S1"
    } | {("S1", 50)}
    assert (
        set(collect_by_key(maintained.archive(spark, out).read(), "symbol", "ts"))
        == expected
    )
    assert_series_share_folders_in_time_order(spark, out)


def test_filtering_removes_only_target_series_from_partition(spark, make_data, out):
    data = make_data(
        coins=[{"symbol": f"S{n}"} for n in range(150)],
        stored_candles=make_stored_series(),
    )
    remaining_df = archive.filter_archive_in_place(spark, data, out)
    assert set(collect_by_key(remaining_df, "symbol", "ts")) == {
        (f"S{n}", ts) for n in range(150, N_SERIES) for ts in (1, 2)
    }
    assert (
        len({path.name for path in Path(out).glob("archive/*/series=*")}) <= MAX_FOLDERS
    )
