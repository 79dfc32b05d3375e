"""Tests for the paginated data source: retries, rate limiting and preserving stored data when pagination fails."""

import json
import time
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_by_key,
    read_csv_rows,
    make_provider_page,
    make_flat_candle,
    collect_rows,
    run_reference_sql,
)
from wickline.domain import HOUR
from wickline.plans.candles.backfill import backfill_from
from wickline.plans.candles.refetching import refetch_archive
from wickline.sources import fetching, maintained
from wickline.sources.provider import ProviderResponse, RateLimitConfig

TIMES = [hour * HOUR for hour in range(1, 40) if hour not in (17, 18, 19)]
AS_OF = 39 * HOUR + 5


def provider(log_path, is_down):
    """Return a fake provider that serves ``TIMES`` in pages of five and logs each call. Each page fails once first."""
    timestamps, seen_pages = TIMES, set()

    def fetch_page(symbol, timeframe, to_ts):
        with open(log_path, "a") as log_file:
            print(json.dumps([time.time(), symbol, to_ts]), file=log_file)
        if is_down(symbol, to_ts):
            raise ConnectionError(symbol)
        if (symbol, to_ts) not in seen_pages:
            seen_pages.add((symbol, to_ts))
            return ProviderResponse(429, "Slow down.")
        page_timestamps = [ts for ts in timestamps if ts <= to_ts][-5:]
        records = [
            {"TIMESTAMP": ts, "OPEN": 1, "HIGH": 1, "LOW": 1, "CLOSE": 1}
            for ts in page_timestamps
        ]
        return ProviderResponse(200, json.dumps({"Data": records}), page_limit=5)

    return fetch_page


def make_hourly_cursors(spark, *symbols):
    return spark.createDataFrame(
        [(symbol, "hourly", AS_OF) for symbol in symbols],
        ["symbol", "timeframe", "cursor"],
    )


def test_backfill_retries_transient_errors_and_preserves_files_of_failed_series(
    spark, out, tmp_path
):
    ranges_df = fetching.split_ranges(
        make_hourly_cursors(spark, "AAA", "DOWN"),
        since=10 * HOUR,
        as_of=AS_OF,
        candles_per_range=12,
    )
    assert ranges_df.count() == 6
    backfill_from(
        provider(tmp_path / "first", lambda *_: False),
        ranges_df,
        out,
        RateLimitConfig(0),
        usd_inr=2,
    )
    failing_provider = provider(
        tmp_path / "second",
        lambda symbol, to_ts: symbol == "DOWN" and to_ts < 8 * 3_600,
    )
    fetched_df = backfill_from(
        failing_provider, ranges_df, out, RateLimitConfig(0), usd_inr=3
    )

    assert sorted((row["symbol"], row["ts"]) for row in collect_rows(fetched_df)) == [
        ("AAA", ts) for ts in TIMES
    ]
    stored_rows = [
        (row["INSTRUMENT"], int(row["TIMESTAMP"]), row["CLOSE"])
        for row in read_csv_rows(f"{out}/backfill/raw")
    ]
    assert stored_rows == [("AAA-INR", ts, "3.0") for ts in TIMES] + [
        ("DOWN-INR", ts, "2.0") for ts in TIMES
    ]
    assert [row["symbol"] for row in read_csv_rows(f"{out}/broken_walks")] == ["DOWN"]


def test_connections_share_rate_limit_and_stop_at_last_page(spark, tmp_path):
    log_path = tmp_path / "calls"
    request_interval = 0.1
    ranges_df = fetching.build_full_ranges(
        make_hourly_cursors(spark, "A", "B").replace(AS_OF, 12 * HOUR)
    )
    pages_df = fetching.fetch_pages(
        provider(log_path, lambda *_: False),
        ranges_df.coalesce(1),
        RateLimitConfig(request_interval, connections=2),
    )
    assert {
        tuple(row)[2:] for row in fetching.build_pagination_report(pages_df).collect()
    } == {("complete", None, 6, 3)}
    assert fetching.extract_fetched_candles(pages_df).count() == 24

    calls = sorted(map(json.loads, log_path.read_text().splitlines()))
    requested_cursors = [to_ts for _, symbol, to_ts in calls if symbol == "A"]
    assert (
        requested_cursors == [12 * HOUR] * 2 + [8 * HOUR - 1] * 2 + [3 * HOUR - 1] * 2
        and len(calls) == 12
    )
    assert all(
        earlier[0] // request_interval < later[0] // request_interval
        for earlier, later in pairwise(calls)
    )


class TestRefetchArchive:
    @pytest.fixture
    def data(self, make_data):
        def make_response(symbol, to_ts, candles=(), **overrides):
            fields = {
                "kind": "history",
                "subject": f"{symbol}-USD",
                "timeframe": "daily",
                "page_limit": 2,
            }
            return (
                fields
                | {"to_ts": to_ts, "body": make_provider_page(candles)}
                | overrides
            )

        # The last JSON body is intentionally truncated.
        faults = [
            {"http_status": 429},
            {"body": '{"Err": {}}'},
            {"body": '{"Data": [{'},
        ]
        responses = [
            *[make_response("FLAKY", 99, **fault) for fault in faults[:2]],
            make_response("FLAKY", 99, [(50, 1), (" 6e1", "2")]),
            make_response("FLAKY", 99, [(70, 9), (80, 9)]),
            make_response("FLAKY", 49, [(10, 0.001), (50, 3)]),
            make_response("FLAKY", 9),
            make_response("DOWN", 99, [(50, 1), (60, 1)]),
            *[make_response("DOWN", 49, **fault) for fault in faults],
            make_response("DOWN", 49, [(40, 1)]),
            make_response("SILENT", 99, [(50, 1), ("junk", 1)]),
            make_response("EMPTY", 99),
        ]
        stored_candles = [
            make_flat_candle(7.0, symbol=symbol, timeframe="daily", ts=5)
            for symbol in ("FLAKY", "DOWN", "EMPTY", "OTHER")
        ]
        return make_data(api_responses=responses, stored_candles=stored_candles)

    def test_overwrites_series_only_when_pagination_completes(self, spark, data, out):
        report_df = refetch_archive(spark, data, out)
        assert_same_rows(report_df, run_reference_sql(data, "refetch_archive"))
        assert {row[0]: row[2:] for row in report_df.collect()} == {
            "FLAKY": (
                "complete",
                None,
                5,
                3,
                3,
                True,
                3,
                50,
                60,
                pytest.approx(6 * 92.38),
            ),
            "DOWN": ("broken", 49, 4, 1, 2, False, 1, 5, 5, 7),
            "SILENT": ("broken", 49, 4, 1, 1, False, 0, None, None, None),
            "EMPTY": ("complete", None, 1, 1, 0, False, 1, 5, 5, 7),
        }
        assert sorted(
            row["symbol"] for row in read_csv_rows(f"{out}/broken_walks")
        ) == ["DOWN", "SILENT"]
        (file_uri,) = [
            uri
            for uri in maintained.archive(spark, out).read().inputFiles()
            if "FLAKY" in uri
        ]
        assert pq.ParquetFile(file_uri.removeprefix("file://")).read()[
            "ts"
        ].to_pylist() == [50, 50, 60]

    def test_crash_preserves_archive_and_reruns_are_idempotent(
        self, spark, data, out, stop_at
    ):
        stop_at("archive", nth=2)
        with pytest.raises(SimulatedCrash):
            refetch_archive(spark, data, out)
        assert {
            row.close for row in maintained.archive(spark, out).read().collect()
        } == {7.0}
        assert (
            collect_by_key(
                refetch_archive(spark, data, out, calls_per_page=4), "symbol"
            )["DOWN"]["stored_rows"]
            == 3
        )
        rows_before_rerun = collect_rows(maintained.archive(spark, out).read())
        refetch_archive(spark, data, out, calls_per_page=4)
        assert_same_rows(maintained.archive(spark, out).read(), rows_before_rerun)
