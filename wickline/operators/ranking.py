"""Deduplication and top-N selection by key. Both reduce each group map-side, before the shuffle."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions import ColumnOrName
from wickline.session import get_shuffle_partitions

_MANY_PARTITIONS = 1_000


def keep_last(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order``. Null is treated as a regular key value."""
    return _deduplicate_by_key(F.max_by, df, keys, order)


def keep_first(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the smallest ``order``."""
    return _deduplicate_by_key(F.min_by, df, keys, order)


def _deduplicate_by_key(
    agg_fn: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    # One aggregate per column preserves hash aggregation for numeric rows and allows column pruning.
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    return df.groupBy(*keys).agg(
        *[agg_fn(name, sort_key).alias(name) for name in df.columns if name not in keys]
    )


def top_n(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based ``position`` column.

    Spark limits each input partition to ``n`` rows per key before the shuffle. A salted first pass is added when that
    is not enough: if ``n`` exceeds Spark's window group limit threshold, or if there are very many partitions.
    """
    spark = df.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = _rank_and_limit(
            df, [*keys, F.pmod(F.xxhash64(*df.columns), F.lit(n_partitions))], order, n
        )
    elif n_partitions > _MANY_PARTITIONS:
        salted_df = df.withColumn(
            "_salt", F.spark_partition_id() % math.isqrt(n_partitions)
        )
        df = _rank_and_limit(salted_df, [*keys, "_salt"], order, n).drop("_salt")
    return _rank_and_limit(df, keys, order, n)


def _rank_and_limit(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)
