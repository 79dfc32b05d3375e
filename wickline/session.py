"""Spark session setup and helpers for shared storage, checkpointing, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wickline.sources import files

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams checkpoint in every batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Epochs and batches repeat the same plans, so reuse the generated code across them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Window functions and parsing are expensive per byte, so even small shuffles benefit from multiple tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SIZE_ESTIMATE_LIMIT_BYTES = 1 << 512


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("wickline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="wickline-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique path under the shared folder."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/wickline-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder in shared storage and delete it on exit."""
    folder = f"{get_shared_folder(spark)}/wickline-scratch-{uuid.uuid4().hex}"
    files.make_directory(spark, folder)
    try:
        yield folder
    finally:
        files.remove(spark, folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss.

    Spark estimates a join's size as the product of its input sizes and preserves that estimate across checkpoints.
    In iterative joins its digit count doubles each iteration until planning stalls, so oversized estimates are reset.
    """
    spark = df.sparkSession
    get_shared_folder(spark)
    checkpointed = df.checkpoint()
    if (
        checkpointed._jdf.queryExecution().analyzed().stats().sizeInBytes()
        < _SIZE_ESTIMATE_LIMIT_BYTES
    ):
        return checkpointed
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed._jdf.rdd(), checkpointed._jdf.schema()
        ),
        spark,
    )


def cache_with_release(df: DataFrame) -> tuple[DataFrame, Callable[[], object]]:
    """Cache ``df`` on the executors and return the cached DataFrame with a callback that unpersists it.

    Lost partitions are recomputed, as with ``persist``. Unlike ``persist``, this truncates the query plan, which
    would otherwise double in size with each loop iteration.
    """
    spark = df.sparkSession
    storage_level = files.get_java_class(
        spark, "org.apache.spark.storage.StorageLevel"
    ).MEMORY_AND_DISK()
    cached_rdd = df._jdf.rdd().persist(storage_level)
    cached_df = DataFrame(
        spark._jsparkSession.createDataFrame(cached_rdd, df._jdf.schema()), spark
    )
    return cached_df, lambda: cached_rdd.unpersist(False)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks overlap with other work."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
