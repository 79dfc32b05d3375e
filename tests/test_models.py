"""Tests for network gradients, the training loop, and the training and inference jobs."""

import json
import math
import re
import statistics
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support import INF, NAN, plan_text, make_flat_candle
from wickline.domain import HOUR
from wickline.models.settings import TrainingSettings
from wickline.models.windows import Shards
from wickline.sources.inputs import load


def sine_wave(length, period=25):
    return [100 + 10 * math.sin(2 * math.pi * step / period) for step in range(length)]


def candles(closes, start=0, **overrides):
    return [
        make_flat_candle(close, ts=(start + step) * HOUR, **overrides)
        for step, close in enumerate(closes)
    ]


def make_ignored_candles(**overrides):
    """Return rows that are ignored when prepended to a series: null timestamp, null or non-finite close, or superseded."""
    ignored_rows = [
        make_flat_candle(1e6, ts=None),
        make_flat_candle(NAN, ts=-1),
        make_flat_candle(INF, ts=-2),
        make_flat_candle(None, ts=-3),
        make_flat_candle(1e6, ts=0),
    ]
    return [row | overrides for row in ignored_rows]


def index_by_series(rows):
    return {(row.get("symbol") or row["coin"], row["timeframe"]): row for row in rows}


class TestTrainingLoop:
    SMALL_SHARDS = TrainingSettings(
        window=12, epochs=2, block_windows=300, shard_windows=300
    )
    SETTINGS = replace(
        SMALL_SHARDS, batch_size=8, epochs=4, patience=4, learning_rate=0.003
    )

    def test_round_prunes_other_shards_and_launches_no_empty_tasks(self, spark):
        lengths = [3_000, 900, 900, *[130] * 40, 20]
        series_df = spark.createDataFrame(
            list(enumerate(lengths)), "symbol long, n_closes long"
        )
        value_exprs = [
            "position AS ts",
            "sin(position) AS close",
            "-1d AS lo",
            "1d AS hi",
        ]
        closes_df = series_df.withColumn(
            "position", F.explode(F.sequence(F.lit(1), "n_closes"))
        ).selectExpr("*", *value_exprs)

        def get_task_loads(shards, round_index):
            paired_df = shards.paired_with(
                series_df.select("symbol"), in_round=round_index
            )
            load_expr = F.sum(
                (F.col("n_train") + F.col("n_val")) / F.col("n_shards") + 64
            )
            load_by_task = dict(
                paired_df.groupBy(F.spark_partition_id()).agg(load_expr).collect()
            )
            assert sorted(load_by_task) == list(
                range(len(shards.wavefront.tasks(round_index)))
            )
            assert re.search(
                rf"PartitionFilters: \[[^]]*shard#\w+ = {round_index}\)",
                plan_text(paired_df),
            )
            return list(load_by_task.values())

        with Shards.cut(closes_df, ["symbol"], self.SMALL_SHARDS) as shards:
            shard_file = Path(shards.rows.inputFiles()[0].removeprefix("file:"))
            assert shard_file.exists() and shards.wavefront.rounds == 10
            first_loads, second_loads, last_loads = (
                get_task_loads(shards, round_index) for round_index in (0, 1, 9)
            )
            cores = spark.sparkContext.defaultParallelism
            assert (len(first_loads), len(second_loads), len(last_loads)) == (
                min(max(cores, 25), 43),
                min(max(cores, 2), 3),
                1,
            )
            assert max(first_loads) <= statistics.fmean(first_loads) + 320
            assert (
                len(get_task_loads(shards.only(series_df.filter("symbol = 1")), 0)) == 1
            )
        assert shards.series().count() == len(lengths) and not shard_file.exists()
