"""Tree aggregation of per-batch arrays, such as gradients or Gram matrices."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wickline.functions.numbers import integer_divide

MAX_FETCHED_BYTES = 16 << 20

_FAN_IN = 64
_PARTIAL_SUM_SCHEMA = "origin int, total binary"


def tree_sum(
    rows: DataFrame,
    n_partitions: int,
    map_fn: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    dtype: DTypeLike,
) -> np.ndarray:
    """Sum ``map_fn``, which returns a flat array of length ``size``, over all batches of ``rows``.

    ``n_partitions`` is the partition count of ``rows``. Each task sums its own batches. The partial sums are then
    merged on the executors, level by level, until one array or at most ``MAX_FETCHED_BYTES`` remains. They are always
    added in partition order, so the same partitions produce a bitwise identical result.
    """

    def sum_partition(
        batches: Iterator[pa.RecordBatch], value: Callable
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype)
        for batch in batches:
            total += value(batch)
        yield pa.record_batch(
            {
                "origin": np.int32([TaskContext.get().partitionId()]),
                "total": [total.tobytes()],
            }
        )

    def merge_sums(partial_sums: pa.RecordBatch | pa.Table) -> np.ndarray:
        return sum(
            (
                np.frombuffer(total.as_buffer(), dtype)
                for total in partial_sums["total"]
            ),
            np.zeros(size, dtype),
        )

    partial_sums = rows.mapInArrow(
        partial(sum_partition, value=map_fn), _PARTIAL_SUM_SCHEMA
    )
    while (
        n_partitions > 1
        and n_partitions * size * np.dtype(dtype).itemsize > MAX_FETCHED_BYTES
    ):
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        repartitioned = partial_sums.repartitionById(
            n_partitions, integer_divide("origin", _FAN_IN).cast("int")
        )
        partial_sums = repartitioned.sortWithinPartitions("origin").mapInArrow(
            partial(sum_partition, value=merge_sums), _PARTIAL_SUM_SCHEMA
        )
    return merge_sums(partial_sums.toArrow().sort_by("origin"))
