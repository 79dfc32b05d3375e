"""Divide series into chronological splits, and into shards small enough to train on in one task.

Window ``w`` of a series reads its inputs starting at position ``w``. The earliest windows form the training split,
followed by the validation split and then the test split.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import ColumnOrName, to_column, signals
from wickline.functions.numbers import integer_divide
from wickline.models.settings import TrainingSettings
from wickline.models.wavefront import Wavefront, join_in_tasks
from wickline.operators.lookup import Lookup
from wickline.session import checkpoint, scratch_folder

PLAN_COLUMNS = ["n_closes", "n_windows", "skip_reason", "n_train", "n_val", "n_test"]

# A skipped series with fewer than this many closes beyond one window and its horizon is reported as too_few_rows.
_SPARE_CLOSES = 20

# Keep row groups small: a shard can reach a megabyte, and Parquet readers and writers buffer a whole row group.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 8,
}


def with_split_plan(series_df: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Add ``n_windows`` and either a ``skip_reason`` or the three split sizes, derived from ``n_closes``.

    An existing ``horizon`` column overrides ``settings.horizon``.
    """
    if "horizon" not in series_df.columns:
        series_df = series_df.withColumn("horizon", F.lit(settings.horizon))
    extra_closes = F.col("n_closes") - settings.window - F.col("horizon")
    n_windows = F.col("n_windows")
    n_test = F.greatest(F.floor(n_windows * settings.test_share), F.lit(1))
    n_val = F.greatest(F.floor((n_windows - n_test) * settings.val_share), F.lit(1))
    sizes = {"n_train": n_windows - n_test - n_val, "n_val": n_val, "n_test": n_test}
    trainable = (n_windows >= settings.min_windows) & (sizes["n_train"] > 0)
    reason = F.when(extra_closes < _SPARE_CLOSES, "too_few_rows").otherwise(
        "too_few_windows"
    )
    return series_df.withColumn(
        "n_windows", F.greatest(extra_closes + 1, F.lit(0))
    ).withColumns(
        {
            "skip_reason": F.when(~trainable, reason),
            **{name: F.when(trainable, size) for name, size in sizes.items()},
        }
    )


def assign_split(window_no: ColumnOrName) -> Column:
    """Return the split a window belongs to: ``train``, ``val`` or ``test``."""
    holdout_offset = to_column(window_no) - F.col("n_train")
    return (
        F.when(holdout_offset <= 0, "train")
        .when(holdout_offset <= F.col("n_val"), "val")
        .otherwise("test")
    )


@dataclass(frozen=True)
class Shards:
    """Series split into shards of up to about ``settings.shard_windows`` windows, stored partitioned by round.

    Each row holds its series' split plan and ``points``: the closes its windows need, each with ``ts``, its ``scaled``
    value and the ``window_no`` that starts there (0 if none). Windows are only materialized inside a task, because they
    expand the data sixtyfold. A series that is too short is stored as a single placeholder row.

    As a context manager, it deletes the stored rows on exit. :meth:`series` remains readable afterwards.
    """

    rows: DataFrame
    keys: list[str]
    settings: TrainingSettings
    wavefront: Wavefront
    _cleanup: ExitStack

    @classmethod
    def cut(
        cls, numbered_df: DataFrame, keys: Sequence[str], settings: TrainingSettings
    ) -> Shards:
        """Build and store shards from closes that have ``position``, ``n_closes``, ``lo`` and ``hi`` columns."""
        spark = numbered_df.sparkSession
        planned_df = with_split_plan(numbered_df, settings)
        if settings.scale_by_training:
            planned_df = _with_training_bounds(planned_df, keys, settings)
        shards_df = _build_shards(planned_df, keys, settings)
        with ExitStack() as cleanup:
            path = f"{cleanup.enter_context(scratch_folder(spark))}/shards"
            shards_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).partitionBy(
                "shard"
            ).parquet(path)
            stored_df = spark.read.schema(shards_df.schema).parquet(path)
            wavefront = Wavefront.plan(
                stored_df.drop("points"), keys, settings.shard_windows
            )
            return cls(stored_df, list(keys), settings, wavefront, cleanup.pop_all())

    def __enter__(self) -> Shards:
        return self

    def __exit__(self, *_: object) -> None:
        self._cleanup.close()

    def series(self) -> DataFrame:
        """Return one row per series, including skipped ones, with its split plan, ``horizon`` and scaling bounds."""
        return self.wavefront.outline.filter(F.col("shard") == 0).select(
            *self.keys, "horizon", "lo", "hi", *PLAN_COLUMNS
        )

    def only(self, series_df: DataFrame) -> Shards:
        """Filter to the given series and reassign their shards to tasks, without shuffling any closes."""
        metadata_df = self.rows.drop("points").join(
            series_df.select(*self.keys), self.keys, "left_semi"
        )
        return replace(
            self,
            wavefront=Wavefront.plan(
                metadata_df, self.keys, self.settings.shard_windows
            ),
        )

    def of_split_series(self) -> Shards:
        """Filter to multi-shard series and reassign their shards to tasks."""
        multi_shard = replace(self, rows=self.rows.filter("n_shards > 1"))
        return multi_shard.only(self.wavefront.outline.filter("n_shards > 1"))

    def as_arrays(
        self, *fields: str, in_round: int | None = None, also: Sequence[str] = ()
    ) -> DataFrame:
        """Return the shards of trainable series, with their split plan and their point fields as array columns."""
        shards_df = (
            self.rows
            if in_round is None
            else self.rows.filter(F.col("shard") == in_round)
        )
        array_cols = [f"points.{field}" for field in ("window_no", "scaled", *fields)]
        plan_cols = [
            "shard",
            "n_shards",
            "n_blocks",
            "horizon",
            "n_train",
            "n_val",
            "n_windows",
        ]
        return shards_df.filter("n_train > 0").selectExpr(
            *self.keys, *plan_cols, *also, *array_cols
        )

    def following(self, rounds: range) -> DataFrame:
        """Collect each series' window data for the given rounds into the array ``following``, sorted by shard."""
        shards_df = self.as_arrays().filter(
            F.col("shard").between(rounds.start, rounds.stop - 1)
        )
        sorted_shards = F.sort_array(
            F.collect_list(F.struct("shard", "window_no", "scaled"))
        )
        return shards_df.groupBy(*self.keys).agg(sorted_shards.alias("following"))

    def paired_with(
        self, series_df: DataFrame, *fields: str, in_round: int | None = None
    ) -> DataFrame:
        """Join each shard, in its assigned task, to its series' row of ``series_df``, with point fields as arrays.

        If ``in_round`` is set, only that round's partition is read and only its tasks are launched.
        """
        shards_df = self.wavefront.with_task(self.as_arrays(*fields, in_round=in_round))
        replicated_df = self.wavefront.for_each_shard(series_df, self.keys, in_round)
        return join_in_tasks(
            shards_df,
            replicated_df,
            [*self.keys, "shard"],
            self.wavefront.tasks(in_round),
        )


def _with_training_bounds(
    planned_df: DataFrame, keys: Sequence[str], settings: TrainingSettings
) -> DataFrame:
    """Replace ``lo`` and ``hi`` with the min and max of the closes used by training windows."""
    train_df = planned_df.filter(
        F.col("position") < F.col("n_train") + settings.window + F.col("horizon")
    )
    bounds_df = checkpoint(
        train_df.groupBy(*keys).agg(
            F.min("close").alias("lo"), F.max("close").alias("hi")
        )
    )
    return Lookup(bounds_df, keys).join(planned_df.drop("lo", "hi"), "position", "left")


def _build_shards(
    planned_df: DataFrame, keys: Sequence[str], settings: TrainingSettings
) -> DataFrame:
    """Replicate each close to the shards that need it. Runs go round-robin to blocks, which are grouped into shards."""
    run_size = settings.run_windows
    block_size = max(settings.block_windows, settings.run_windows)
    blocks_per_shard = max(settings.shard_windows // block_size, 1)
    position = F.col("position")
    n_windows = F.col("n_windows")
    n_shards = F.col("n_shards")
    trainable = F.col("skip_reason").isNull()

    def get_shard(run_number: Column) -> Column:
        return integer_divide(run_number % F.col("n_blocks"), blocks_per_shard)

    first_run = integer_divide(
        F.greatest(position - settings.window - F.col("horizon"), F.lit(0)), run_size
    )
    last_run = integer_divide(F.least(position, n_windows) - 1, run_size)
    target_shards = F.array_distinct(
        F.transform(F.sequence(first_run, last_run), get_shard)
    )
    is_window_start = (position <= n_windows) & (
        get_shard(integer_divide(position - 1, run_size)) == F.col("shard")
    )
    window_no = F.when(is_window_start, position).otherwise(0).alias("window_no")
    point = F.struct(
        position,
        window_no,
        "ts",
        "close",
        signals.scale("close").cast("float").alias("scaled"),
    )
    return (
        planned_df.filter(trainable | (position == 1))
        .withColumn(
            "n_blocks", F.when(trainable, F.ceil(n_windows / block_size)).otherwise(1)
        )
        .withColumn("n_shards", F.ceil(F.col("n_blocks") / blocks_per_shard))
        .withColumn(
            "shard",
            F.explode(F.when(n_shards > 1, target_shards).otherwise(F.array(F.lit(0)))),
        )
        .groupBy(
            *keys, "shard", "n_shards", "n_blocks", "horizon", "lo", "hi", *PLAN_COLUMNS
        )
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
    )
