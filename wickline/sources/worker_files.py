"""Partial file reads in Python on the executors, for cases where Spark's readers would load whole files.

Reads use PyArrow, which supports local and mounted file systems, HDFS and the common object stores.
"""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Iterator
from string import punctuation
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HEAD_BYTES = 8_192


def resolve(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def read_first_line(uri: str) -> str | None:
    """Return a file's first non-blank line, or None. Only the first few kilobytes are fetched."""
    filesystem, path = resolve(uri)
    with filesystem.open_input_file(path) as file:
        reader = io.TextIOWrapper(
            io.BufferedReader(file, _HEAD_BYTES), "utf-8-sig", errors="replace"
        )
        return next((line.rstrip("\n") for line in reader if line.strip()), None)


def read_parquet_value(uri: str, row_index: int, column: str) -> Any:
    """Read one value from a Parquet file by zero-based row index, fetching only one column of one row group."""
    # Spark leaves non-ASCII characters unescaped, which PyArrow rejects.
    filesystem, path = resolve(quote(uri, safe=punctuation))
    with ParquetFile(
        path, filesystem=filesystem, page_checksum_verification=True
    ) as file:
        offset = 0
        for group in range(file.num_row_groups):
            n_rows = file.metadata.row_group(group).num_rows
            if row_index < offset + n_rows:
                return file.read_row_group(group, [column], use_threads=False)[column][
                    row_index - offset
                ].as_py()
            offset += n_rows
    raise IndexError(f"{uri} has no row {row_index}.")


def with_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each ``uri``, add its first non-blank line (``opening``) and whether it was readable (``was_reached``)."""
    for batch in batches:
        first_lines, readable_flags = [], []
        for uri in batch["uri"].to_pylist():
            try:
                first_line, is_readable = read_first_line(uri), True
            except (OSError, pa.ArrowException):
                first_line, is_readable = None, False
            first_lines.append(first_line)
            readable_flags.append(is_readable)
        batch = batch.append_column("opening", pa.array(first_lines, pa.string()))
        yield batch.append_column("was_reached", pa.array(readable_flags, pa.bool_()))
