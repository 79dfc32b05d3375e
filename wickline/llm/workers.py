"""Setup and memory management for the Python workers on Spark executors."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import SparkSession

from wickline.llm.words import CHUNK_BYTES
from wickline.session import resolve_output_folder
from wickline.sources import files

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the workers and set a small Arrow batch size, unless the session already configures one.

    Both the JVM and Python hold several copies of each batch off-heap, where executor memory is limited.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, CHUNK_BYTES)
    _ship_library(spark)


def release_memory() -> None:
    """Release the worker's unused memory to the operating system.

    Allocators retain freed memory and Spark reuses workers, so it would otherwise be unavailable to later stages.
    """
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(0)


def _ship_library(spark: SparkSession) -> None:
    """Distribute the library to all current and future executors through shared storage, once per SparkContext."""
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    zip_path = f"{resolve_output_folder(spark, None)}.zip"
    files.write_bytes(spark, zip_path, buffer.getvalue())
    fs, path = files.get_filesystem_and_path(spark, zip_path)
    sc.addPyFile(fs.makeQualified(path).toUri().toString())
    _shipped_contexts.add(sc)
