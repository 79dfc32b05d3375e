"""Partitioned Parquet tables with atomic writes.

Spark's built-in overwrite replaces partitions one at a time, so an interruption can leave a mix of old and new data.
Here each write goes to a new directory, which becomes visible only once its commit marker exists. A read is a plain
scan of the current partition directories. A table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.functions import ColumnOrName
from wickline.operators.lookup import Lookup
from wickline.session import checkpoint
from wickline.sources import files

# Write modes: overwrite the whole table, overwrite only the partitions being written, or append to them.
REPLACE = "replace"
REWRITE = "rewrite"
APPEND = "append"

COMMIT_MARKER = "_FINISHED"

_GROUPED = "grouped"


class CommittedWrite(NamedTuple):
    """A committed write, stored in a directory named ``write=<number>_<mode>_<attempt>_<label>``."""

    folder: str
    number: int
    mode: str
    label: str


def list_committed_writes(spark: SparkSession, root: str) -> list[CommittedWrite]:
    """List the writes under ``root`` that have a commit marker, newest first."""
    writes = []
    for marker in reversed(files.glob_paths(spark, root, f"write=*/{COMMIT_MARKER}")):
        name = marker.removesuffix(f"/{COMMIT_MARKER}")
        version, mode, _, label = name.removeprefix("write=").split("_", 3)
        writes.append(CommittedWrite(f"{root}/{name}", int(version), mode, label))
    return writes


@contextmanager
def writing(
    spark: SparkSession, root: str, mode: str = APPEND, label: str = ""
) -> Iterator[str]:
    """Yield a new write directory and commit it if the block succeeds."""
    version = (
        max((write.number for write in list_committed_writes(spark, root)), default=0)
        + 1
    )
    folder = f"{root}/write={version:09d}_{mode}_{uuid.uuid4().hex[:8]}_{label}"
    yield folder
    files.write_text(spark, f"{folder}/{COMMIT_MARKER}")


class Table:
    """A Parquet table partitioned by the ``partitions`` expressions. Files are sorted by ``order``, or else ``key``.

    Key columns and partition values must be non-null, and a key must never change partition. Partition values must be
    numbers or simple strings. On write, missing schema columns are filled with null and extra columns are dropped.

    A ``label``, such as a stream's batch id, makes a write idempotent across retries.

    An instance that writes repeatedly, as in a stream, deletes the directories it wrote and later superseded. Cleanup
    lags by one write, so a DataFrame read from the table stays valid through the next write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        partitions: Mapping[str, Column] | None = None,
        order: Sequence[ColumnOrName] = (),
        write_options: Mapping[str, str | int] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.partitions = dict(partitions or {})
        self._order = [*self.partitions, *(order or key)]
        self._write_options = dict(write_options or {})
        self._own_folders: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(list_committed_writes(self.spark, self.root))

    def seeded(self, rows: DataFrame) -> Table:
        """Initialize the table with ``rows`` if it does not exist yet, and return it."""
        if not self.exists():
            self.replace(rows)
        return self

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first write."""
        return self.read_partitioned().drop(*self.partitions)

    def read_partitioned(self) -> DataFrame:
        """Read the table with its partition columns. Filtering on them enables partition pruning."""
        stored_schema, (folders, _) = self._stored_schema, self._folders()
        reader = self.spark.read.schema(stored_schema).options(
            **({"basePath": self.root} if folders else {})
        )
        return reader.parquet(*folders).select(*stored_schema.names)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` map to. Only the partition values are collected to the driver."""
        if not self.partitions:
            return self.read()
        affected_partitions = (
            rows.select(F.concat_ws("/", *self.partitions.values()))
            .distinct()
            .collect()
        )
        partition_filter = F.concat_ws("/", *self.partitions).isin(
            [name for (name,) in affected_partitions]
        )
        return self.read_partitioned().filter(partition_filter).drop(*self.partitions)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        self._write(self._conformed(rows), REPLACE)

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append ``rows`` without reading existing data."""
        if not self._has(label):
            self._write(self._conformed(rows), APPEND, label)

    def upsert(
        self, rows: DataFrame, label: str = "", existing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows``, replacing all stored rows with matching keys. Only affected partitions are rewritten.

        Pass the result of :meth:`read_near` for ``rows`` as ``existing`` if it is already available. Returns ``rows``
        with all their columns, checkpointed so they are computed once and unaffected by later writes.
        """
        rows = checkpoint(rows)
        if not self.exists():
            self._write(self._conformed(rows), REWRITE, label)
        elif not self._has(label):
            keys = Lookup(rows.select(*self.key).distinct(), self.key)
            unchanged = keys.join(
                self.read_near(rows) if existing is None else existing, how="left_anti"
            )
            self._write(self._conformed(rows).unionByName(unchanged), REWRITE, label)
        return rows

    @cached_property
    def _stored_schema(self) -> StructType:
        return (
            self.spark.read.schema(self.schema)
            .parquet()
            .withColumns(self.partitions)
            .schema
        )

    def _has(self, label: str) -> bool:
        return bool(label) and any(
            write.label == label
            for write in list_committed_writes(self.spark, self.root)
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        quoted = {name: f"`{name}`" for name in rows.columns}
        casts = [
            f"CAST({quoted.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
            for field in self.schema
        ]
        return rows.selectExpr(*casts).toDF(*self.schema.names)

    def _write(self, rows: DataFrame, mode: str, label: str = "") -> None:
        if self.partitions:
            # Rebalancing coalesces small partitions into one task and splits large ones across several.
            rows = rows.withColumns(self.partitions).hint("rebalance", *self.partitions)
        if self._order:
            rows = rows.sortWithinPartitions(*self._order)
        own_folders = tuple(self._own_folders)
        superseded = (
            [folder for folder in self._folders()[1] if folder.startswith(own_folders)]
            if own_folders
            else []
        )
        with writing(self.spark, self.root, mode, label) as folder:
            rows.write.options(**self._write_options).partitionBy(
                *self.partitions
            ).parquet(folder)
        for stale_folder in superseded:
            files.remove(self.spark, stale_folder)
        self._own_folders = self._own_folders.difference(superseded) | {folder}

    def _folders(self) -> tuple[list[str], list[str]]:
        """Return the directories in the current snapshot and those superseded by later writes."""
        partitions_by_write: dict[str, set[str]] = {}
        levels = [f"{name}=*" for name in ("write", *self.partitions)]
        for path in files.glob_paths(self.spark, self.root, "/".join(levels)):
            name = path.partition("/")[0]
            partitions_by_write.setdefault(f"{self.root}/{name}", set()).add(
                path.removeprefix(name)
            )

        current, superseded, rewritten = [], [], set()
        writes = iter(list_committed_writes(self.spark, self.root))
        for folder, _, mode, _ in writes:
            partitions = partitions_by_write.get(folder, set())
            live, stale = sorted(partitions - rewritten), sorted(partitions & rewritten)
            current += (
                [folder]
                if live and not stale
                else [folder + partition for partition in live]
            )
            # Keep the commit marker of the latest full overwrite, since it hides all earlier writes.
            superseded += (
                [folder + partition for partition in stale]
                if live or mode == REPLACE
                else [folder]
            )
            if mode == REPLACE:
                break
            if mode == REWRITE:
                rewritten |= partitions
        return current, superseded + [older_write.folder for older_write in writes]


class KeyPartitionedTable(Table):
    """A table that co-locates each key's rows, using at most ``max_folders`` partitions.

    Up to ``max_folders`` keys, each key has its own partition, named by the single expression in ``partitions``. Beyond
    that, creating and listing directories would cost more than the data, so keys are hashed into that many buckets.
    The migration is one full overwrite, whose label signals the new layout to later writers.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: Sequence[str],
        partitions: Mapping[str, Column],
        order: Sequence[ColumnOrName] = (),
        max_folders: int = 128,
    ) -> None:
        super().__init__(spark, root, schema, key, partitions, order)
        (partition_column,) = partitions
        self._groups = {
            partition_column: F.pmod(F.xxhash64(*key), F.lit(max_folders)).cast(
                "string"
            )
        }
        self._max_folders = max_folders

    def read_near(self, rows: DataFrame) -> DataFrame:
        self._follow_grouping()
        return super().read_near(self._conformed(rows))

    def replace(self, rows: DataFrame) -> None:
        if self._follow_grouping() or self._has_many_keys(rows):
            self._write_grouped(rows)
        else:
            super().replace(rows)

    def append(self, rows: DataFrame, label: str = "") -> None:
        self._make_room(rows)
        super().append(rows, label)

    def upsert(
        self, rows: DataFrame, label: str = "", existing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``rows``. ``existing`` is ignored and always re-read, since the partitioning may change first."""
        self._make_room(rows)
        return super().upsert(rows, label)

    def _follow_grouping(self) -> bool:
        """Switch to hash partitioning if the stored table uses it, and return whether it does."""
        if is_hash_partitioned := self._has(_GROUPED):
            self.partitions = self._groups
        return is_hash_partitioned

    def _has_many_keys(self, rows: DataFrame) -> bool:
        return rows.select(*self.key).distinct().count() > self._max_folders

    def _make_room(self, rows: DataFrame) -> None:
        if self._follow_grouping():
            return
        existing = self.read()
        if self._has_many_keys(existing.unionByName(self._conformed(rows))):
            # Skip cleanup: two writes follow, and DataFrames read earlier must stay valid through both.
            self._own_folders.clear()
            self._write_grouped(existing)

    def _write_grouped(self, rows: DataFrame) -> None:
        original_partitions, self.partitions = self.partitions, self._groups
        try:
            self._write(self._conformed(rows), REPLACE, _GROUPED)
        except BaseException:
            self.partitions = original_partitions
            raise
