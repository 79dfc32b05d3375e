"""Fetch the latest rows for selected keys, scanning only as much history as each key needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.operators.lookup import Lookup
from wickline.operators.ranking import top_n
from wickline.session import checkpoint

# Maximum number of leading-key values in the IN filter pushed down to Parquet for row group skipping.
_MAX_PUSHED_VALUES = 1_000


def get_latest_n_per_key(
    df: DataFrame,
    keys_df: DataFrame,
    order: Sequence[str],
    n: int,
    predicates: Sequence[Column],
) -> DataFrame:
    """Return up to ``n`` rows with the greatest ``order`` for each key in ``keys_df``.

    ``predicates`` split the rows into ranges, ordered newest to oldest. A row from an older range cannot outrank one
    from a newer range, so a key is complete as soon as it has ``n`` rows. This is the stopping rule of the threshold
    algorithm (Fagin, Lotem and Naor, 2001). Each range is scanned only for keys that still need rows, and scanning
    stops once all keys are complete.
    """
    keys, result_df = keys_df.columns, df.limit(0)
    pending_df = checkpoint(
        keys_df.dropna().distinct().withColumn("_missing", F.lit(n))
    )
    for range_number, predicate in enumerate(predicates, start=1):
        values = _collect_pushdown_values(pending_df, keys[0])
        if not values:
            break
        matched_df = Lookup(pending_df, keys).join(
            df.filter(predicate & _build_pushdown_filter(keys[0], values)), order[0]
        )
        latest_df = top_n(matched_df, keys, [F.desc(name) for name in order], n)
        selected_df = checkpoint(
            latest_df.filter(F.col("position") <= F.col("_missing")).select(*df.columns)
        )
        result_df = result_df.unionByName(selected_df)
        if range_number < len(predicates):
            pending_df = checkpoint(
                _update_missing_counts(pending_df, selected_df, keys)
            )
    return result_df


def filter_by_keys(df: DataFrame, keys_df: DataFrame, salt_by: str) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, which should be materialized. Small key sets are pushed down to Parquet."""
    keys = keys_df.columns
    pruned_df = df.filter(
        _build_pushdown_filter(
            keys[0], _collect_pushdown_values(keys_df.dropna(), keys[0])
        )
    )
    return Lookup(keys_df, keys).join(pruned_df, salt_by, "left_semi")


def _collect_pushdown_values(df: DataFrame, col_name: str) -> list:
    """Collect a column's values, capped at one more than the pushdown limit so that overflow can be detected."""
    return [
        value
        for (value,) in df.select(col_name).limit(_MAX_PUSHED_VALUES + 1).collect()
    ]


def _build_pushdown_filter(col_name: str, values: list) -> Column:
    return (
        F.col(col_name).isin(sorted(set(values)))
        if len(values) <= _MAX_PUSHED_VALUES
        else F.lit(True)
    )


def _update_missing_counts(
    pending_df: DataFrame, selected_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    counts_df = pending_df.unionByName(
        selected_df.select(*keys, F.lit(-1).alias("_missing"))
    )
    return (
        counts_df.groupBy(*keys)
        .agg(F.sum("_missing").alias("_missing"))
        .filter(F.col("_missing") > 0)
    )
