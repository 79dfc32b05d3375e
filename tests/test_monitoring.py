"""Tests for report stages, quality gates, drift detection, approximate statistics and features."""

import bisect
import math
import os
import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOW,
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    read_csv_rows,
    make_flat_candle,
    collect_rows,
    run_reference_sql,
)
from wickline.domain import DAY
from wickline.plans.monitoring import (
    drift,
    features,
    inventory,
    quality,
    reports,
    retention,
)
from wickline.sources.inputs import load


class TestSketches:
    def test_approx_quantile_rank_error_is_within_one_percent(self, spark, make_data):
        rng = random.Random(2)
        closes_by_path = {
            "long": [rng.lognormvariate(0, 3) for _ in range(60_000)],
            "flat": [7.0] * 500,
            "one": [-1.0],
        }
        raw_rows = [
            {"path": path, "close": repr(close)}
            for path, closes in closes_by_path.items()
            for close in closes
        ]
        data = make_data(
            raw_candles=[*raw_rows, {"path": "junk", "close": "NaN"}, {"path": "one"}]
        )
        quantiles = collect_by_key(
            inventory.price_quantiles_approx(spark, data), "path"
        )
        assert quantiles.keys() == closes_by_path.keys()
        for path, closes in closes_by_path.items():
            closes, row = sorted(closes), quantiles[path]
            assert (row["n_closes"], row["close_min"], row["close_max"]) == (
                len(closes),
                closes[0],
                closes[-1],
            )
            for percentile in (5, 25, 50, 75, 95):
                value = row[f"p{percentile:02d}"]
                rank = percentile / 100 * len(closes)
                tolerance = len(closes) / 100 + 1
                min_rank = bisect.bisect_left(closes, value) + 1
                max_rank = bisect.bisect_right(closes, value)
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance <= rank <= max_rank + tolerance
                )

    def test_approx_distinct_count_is_within_five_percent(self, spark, make_data):
        raw_rows = [
            {
                "path": f"raw/{n % 3}.csv",
                "instrument": ("a", "A")[n % 2],
                "timestamp_text": f"{n % 39_999}.{n % 7}",
            }
            for n in range(100_000)
        ]
        data = make_data(
            raw_candles=[*raw_rows, {"path": "loose.csv", "timestamp_text": "5"}]
        )
        folders = collect_by_key(
            inventory.distinct_candles_approx(spark, data), "folder"
        )
        assert folders["raw"]["distinct_estimate"] == pytest.approx(39_999, rel=0.05)
        assert (folders["raw"]["keyed_rows"], *list(folders[""].values())[1:]) == (
            100_000,
            1,
            0,
            0,
        )

    def test_pegged_coin_is_sliced_without_skew_and_drift_is_exact(
        self, spark, make_data, monkeypatch, plans
    ):
        monkeypatch.setattr(drift, "_ROWS_PER_TASK", 1_000)
        rng = random.Random(5)
        pegs = {"archive": 83.0, "live": 83.001}
        rows = [
            make_flat_candle(rng.gauss(peg, 0.01), layer=layer)
            for layer, peg in pegs.items()
            for _ in range(2_000)
        ]
        data = make_data(stored_candles=rows)
        slice_counts_df = (
            load(spark, data, "stored_candles")
            .groupBy(drift._value_slice(F.col("close")))
            .count()
        )
        assert slice_counts_df.agg(F.max("count")).first()[0] < len(rows) / 100
        assert_same_rows(
            drift.drift_report(spark, data), run_reference_sql(data, "drift_report")
        )
        assert "_number" in plans[-1]

    def test_drift_slices_only_long_series_and_handles_ties_consistently(
        self, spark, make_data, monkeypatch
    ):
        rng = random.Random(6)
        sliced_symbols = set()
        original_sliced_curves = drift._sliced_curves

        def spy_sliced_curves(samples_df):
            sliced_symbols.update(row.symbol for row in samples_df.collect())
            return original_sliced_curves(samples_df)

        monkeypatch.setattr(drift, "_ROWS_PER_TASK", 200)
        monkeypatch.setattr(drift, "_sliced_curves", spy_sliced_curves)
        rows = [
            make_flat_candle(
                rng.choice([-1.5, -0.0, 0.0, 2.0, rng.random()]),
                symbol=symbol,
                layer=layer,
            )
            for symbol, length in {"LONG": 101, "EDGE": 100, "TINY": 1}.items()
            for layer in ("archive", "live")
            for _ in range(length)
        ]
        data = make_data(
            stored_candles=[*rows, make_flat_candle(1.0, symbol="UNPAIRED")]
        )
        assert_same_rows(
            drift.drift_report(spark, data), run_reference_sql(data, "drift_report")
        )
        assert sliced_symbols == {"LONG"}

    def test_approx_drift_is_close_to_exact_drift(self, spark, make_data):
        rng = random.Random(4)
        samples = {
            "SHIFTED": (
                [rng.gauss(0, 1) for _ in range(20_000)],
                [rng.gauss(0.2, 1) for _ in range(7_000)],
            ),
            "STEPPED": (
                [rng.randint(-1, 2) for _ in range(999)],
                [rng.randint(0, 3) for _ in range(77)],
            ),
            "FLAT": ([5] * 300, [5] * 7),
            "TINY": ([1, 2, 3], [2]),
            "UNPAIRED": ([1], []),
        }
        rows = [
            make_flat_candle(float(price), symbol=symbol, layer=layer)
            for symbol, sample_pair in samples.items()
            for layer, prices in zip(("archive", "live"), sample_pair)
            for price in prices
        ]
        data = make_data(stored_candles=rows)
        exact = run_reference_sql(data, "drift_report")
        estimates = collect_by_key(
            drift.drift_approx(spark, data), "symbol", "column_name"
        )
        assert_same_rows(drift.drift_report(spark, data), exact)
        assert len(estimates) == len(exact) == 16
        for row in exact:
            estimate = estimates[row["symbol"], row["column_name"]]
            n = row["n_reference"]
            m = row["n_current"]
            assert (estimate["n_reference"], estimate["n_current"]) == (n, m)
            assert estimate["ks_estimate"] == pytest.approx(
                row["ks_statistic"], abs=0.02
            )
            assert estimate["drifted"] == (
                estimate["ks_estimate"] > 1.358 * math.sqrt((n + m) / (n * m))
            )


class TestDriftBetweenFiles:
    def test_compares_two_csv_files_as_one_series(self, spark, tmp_path, out):
        for name, prices in (("before", (1, 2, 3, 4, "n/a")), ("after", (3, 4, 5, 6))):
            (tmp_path / f"{name}.csv").write_text(
                "OPEN,HIGH,LOW,CLOSE\n" + "".join(f"{p},{p},{p},{p}\n" for p in prices)
            )
        drift.drift_report(
            spark,
            "",
            out,
            reference=f"{tmp_path}/before.csv",
            current=f"{tmp_path}/after.csv",
        )
        assert [
            (row["ks_statistic"], row["drifted"]) for row in read_csv_rows(out)
        ] == [("0.5", "false")] * 4

    def test_error_lists_missing_price_columns(self, spark, small, tmp_path):
        (tmp_path / "thin.csv").write_text("OPEN,CLOSE\n1,1\n")
        with pytest.raises(ValueError, match="high, low"):
            drift.drift_report(spark, small, current=f"{tmp_path}/thin.csv")


class TestGates:
    def test_quality_gate_raises_on_missing_files_or_columns(
        self, spark, small, make_data
    ):
        with pytest.raises(ValueError, match="no stored candle files"):
            quality.quality_gate(spark, make_data())
        with pytest.raises(ValueError, match="instrument"):
            quality.validate_files(
                load(spark, small, "stored_candles").drop("instrument")
            )

    def test_retention_audit_lists_storage_directory(self, spark, make_data, tmp_path):
        for name in (
            "raw/daily/alpha_inr_daily.csv",
            "models/daily/ALPHA_INR.model",
            "scalers/daily/alpha_INR.scaler",
        ):
            (tmp_path / "my store" / name).parent.mkdir(parents=True)
            (tmp_path / "my store" / name).write_text("x")
        audit_df = retention.retention_audit(
            spark, make_data(coins=[{"symbol": "AAA"}]), storage=f"{tmp_path}/my store"
        )
        assert audit_df.count() == 10 and set(
            collect_by_key(audit_df.filter("present"), "kind")
        ) == {"raw", "model"}

    def test_inventory_writes_four_reports(self, spark, small, out):
        inventory.dataset_inventory(spark, small, out)
        job_by_folder = {
            "files": "dataset_inventory",
            "layers": "layer_summary",
            "artifacts": "artifact_inventory",
            "series": "series_inventory",
        }
        for folder, job in job_by_folder.items():
            assert len(read_csv_rows(f"{out}/inventory/{folder}")) == len(
                run_reference_sql(small, job)
            )


class TestFeatures:
    @staticmethod
    def candle(instrument, event_time, price=1.0):
        return make_flat_candle(
            price, volume=0.0, instrument=instrument, date_utc=event_time
        )

    def test_feature_ttl_is_exactly_seven_days(self, spark, make_data):
        predictions = [
            {"created_at": offset} for offset in (-1, 0, 7 * DAY, 7 * DAY + 0.001)
        ]
        data = make_data(
            stored_candles=[self.candle("AAA-INR", 0), self.candle("AAA-INR", 0, 2.0)],
            predictions=predictions,
        )
        closes = [
            row["close"]
            for row in collect_rows(
                features.point_in_time_features(spark, data).orderBy("id")
            )
        ]
        assert closes == [None, 2, 2, None]

    def test_materialization_upserts_online_table(self, spark, make_data, out):
        features.materialize_features(
            spark,
            make_data(stored_candles=[self.candle("A", 0), self.candle("B", 0)]),
            out,
        )
        for data in [make_data(stored_candles=[self.candle("A", 9)])] * 2 + [
            make_data()
        ]:
            features.materialize_features(spark, data, out)
            online_rows = collect_by_key(
                features.open_online_table(spark, out).read(), "instrument"
            )
            assert {name: row["date_utc"] for name, row in online_rows.items()} == {
                "A": timestamp_at(9),
                "B": timestamp_at(0),
            }
        assert features.get_time_bounds(features.read_history(spark, out)) == (
            NOW * 10**6,
            NOW * 10**6,
        )


class TestReportStages:
    def test_reruns_only_failed_stages(self, spark, small, out):
        outcomes = collect_by_key(reports.run_report_stages(spark, small, out), "stage")
        assert len(outcomes) == 6
        for name, outcome in outcomes.items():
            rows = run_reference_sql(small, name)
            n_failed = sum(
                False in (row.get("success"), row.get("present")) for row in rows
            )
            assert list(outcome.values()) == [
                name,
                len(rows),
                n_failed,
                not n_failed,
                bool(n_failed),
            ]

    def test_reruns_only_stages_affected_by_crash_or_parameter_or_input_change(
        self, spark, small, out, tmp_path, stop_at
    ):
        data = shutil.copytree(small, tmp_path / "data", copy_function=shutil.copyfile)
        stages = ["drift_report", "feature_source", "materialize_features"]

        def run_stages(**parameters):
            outcomes = collect_rows(
                reports.run_reports(spark, str(data), out, stages, **parameters)
            )
            return {row["stage"]: row["passed"] for row in outcomes if row["ran"]}

        stop_at("drift_report")
        assert run_stages() == {
            "drift_report": False,
            "feature_source": True,
            "materialize_features": True,
        }
        assert run_stages() == {"drift_report": True}
        assert run_stages(rows_per_instrument=3).keys() == {
            "feature_source",
            "materialize_features",
        }
        os.utime(Path(data) / "stored_candles.parquet", (1, 1))
        assert run_stages(rows_per_instrument=3).keys() == set(stages)
