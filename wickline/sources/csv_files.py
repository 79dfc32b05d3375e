"""CSV I/O with headers: write reports and partitioned series, and read directory trees with mixed schemas."""

from __future__ import annotations

import codecs
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions import ColumnOrName
from wickline.functions.paths import file_name
from wickline.operators.lookup import Lookup
from wickline.session import checkpoint, get_shuffle_partitions
from wickline.sources.files import (
    get_max_partition_bytes,
    decode_uri,
    get_input_file_uris,
    list_entry_names,
    relative_path,
)
from wickline.sources.worker_files import with_first_lines

# Escape quotes by doubling them (RFC 4180), and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}

# On the local file system, Hadoop writes a checksum file per data file, which doubles the cost of a short series.
# Other file systems are not affected.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4

_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'
_BALANCED_QUOTES_PATTERN = r'\A(?:(?:(?:"[^"]*+")++|[^",]*+)(?:,|\r?\z))*+\z'

# Folder names are limited to 255 bytes, including the column name. Spark percent-encodes some characters as 3 bytes.
_MAX_FOLDER_NAME_BYTES = 240
_FOLDER_ESCAPE_PATTERN = r"""[\x00-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


def shorten_partition_keys(*keys: str) -> dict[str, Column]:
    """Return an expression per key that truncates values too long for a folder name and appends their hash."""

    def shorten_key(key: str) -> Column:
        escaped_bytes = F.octet_length(key) + 2 * F.regexp_count(
            key, F.lit(_FOLDER_ESCAPE_PATTERN)
        )
        shortened = F.concat_ws("~", F.substring(key, 1, 32), F.md5(key))
        return F.when(escaped_bytes > _MAX_FOLDER_NAME_BYTES, shortened).otherwise(
            F.col(key)
        )

    return {key: shorten_key(key) for key in keys}


def restore_partition_key(
    rows: DataFrame, key: str, original_keys: DataFrame, spread_by: str
) -> DataFrame:
    """Reverse :func:`shorten_partition_keys` after a read by looking up the full values in ``original_keys``."""
    key_mapping = original_keys.select(
        F.col(key).alias("_whole"), shorten_partition_keys(key)[key].alias(key)
    )
    key_lookup = Lookup(
        checkpoint(key_mapping.filter(F.col(key) != F.col("_whole")).distinct()), [key]
    )
    return (
        key_lookup.join(rows, spread_by, "left")
        .withColumn(key, F.coalesce("_whole", key))
        .select(*rows.columns)
    )


def write_report(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as CSV with a header, overwriting any previous output."""
    rows.write.options(**_CSV_OPTIONS).csv(folder, mode="overwrite")


def publish_report(rows: DataFrame, folder: str) -> DataFrame:
    """Write a report and return its rows, checkpointed to avoid recomputation."""
    rows = checkpoint(rows)
    write_report(rows, folder)
    return rows


def write_series(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[ColumnOrName],
    keep_others: bool = True,
    presorted: bool = False,
) -> None:
    """Write ``columns`` as CSV with headers, partitioned by ``partition_by`` (see :func:`shorten_partition_keys`).

    With ``keep_others``, only partitions that receive rows are overwritten; otherwise all are. Rows are
    range-partitioned, so a long series spans several part files that follow ``order_by`` when read in file name
    order. Set ``presorted`` if the input is already range-partitioned this way.
    """
    rows = rows.withColumns(shorten_partition_keys(*partition_by))
    if not presorted:
        # Pin the partition count: AQE sizes tasks by bytes and ignores the cost of opening many files.
        rows = rows.repartitionByRange(
            get_shuffle_partitions(rows.sparkSession), *partition_by, *order_by
        )
    writer = (
        rows.sortWithinPartitions(*partition_by, *order_by)
        .select(*partition_by, *columns)
        .write.options(**_CSV_OPTIONS)
        .partitionBy(*partition_by)
    )
    overwrite_mode = "dynamic" if keep_others else "static"
    writer.options(**_NO_CHECKSUM_OPTIONS, partitionOverwriteMode=overwrite_mode).csv(
        folder, mode="overwrite"
    )


def write_filtered_series(
    rows: DataFrame,
    condition: Column,
    folder: str,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[ColumnOrName],
) -> None:
    """Write the rows matching ``condition`` with :func:`write_series`.

    If the folder already has output, a series with no matching rows gets a header-only file. Dynamic partition
    overwrite only replaces partitions that receive rows, so that series would otherwise keep its stale data.
    """
    if any(list_entry_names(rows.sparkSession, folder)):
        empty_series = (
            rows.groupBy(*partition_by)
            .agg(F.count_if(condition).alias("kept"))
            .filter("kept = 0")
        )
        headers = empty_series.withColumns(
            shorten_partition_keys(*partition_by)
        ).select(*partition_by, F.lit(",".join(rows.select(*columns).columns)))
        headers.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            *partition_by
        ).mode("overwrite").text(folder)
    write_series(rows.filter(condition), folder, partition_by, order_by, columns)


def read_series(
    spark: SparkSession,
    folders: str | list[str],
    partition_by: Sequence[str],
    schema: str,
) -> DataFrame:
    """Read the output of :func:`write_series`. ``schema`` is applied to the files' columns by position.

    By default Spark launches one listing task per subfolder. Unless the session already sets the listing
    parallelism, this caps it at a few tasks per core.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    reader = spark.read.schema(
        ", ".join([schema, *(f"{name} string" for name in partition_by)])
    )
    rows = reader.options(
        **_CSV_OPTIONS, multiLine=True, ignoreInvalidPartitionPaths=True
    ).csv(folders)
    # Spark writes empty and null keys to the same default partition, so empty keys are read back as null.
    keys = [F.coalesce(name, F.lit("")).alias(name) for name in partition_by]
    return rows.select(
        *keys, *[name for name in rows.columns if name not in partition_by]
    )


class CsvTree:
    """Recursive reader for the CSV files under ``root``, whose headers may differ. Merged files are excluded.

    Spark's reader applies one file's header to all files and matches columns by position. This class instead keeps
    each file's header in the ``headers`` DataFrame and joins it to the rows; only the maximum column count is
    collected. Executors read each header from the first bytes of its file. Paths are relative to ``root``.

    Splitting is decided per file. A file that fits in one task is read unsplit, which is safe for any content. A
    larger file is split unless it has multiline quoted values. Detecting those takes an extra scan of the large
    files; set ``multiline`` to skip it by declaring that all or none of them have such values.

    With ``skip_corrupt``, a file that cannot be read to the end is skipped entirely, without an error. This requires
    a full scan of all files, as does reading headers from storage that only Spark's own readers can access.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        multiline: bool | None = None,
        skip_corrupt: bool = False,
    ) -> None:
        self._spark = spark
        self._root = root
        self._multiline = multiline
        self._listing = {
            "recursiveFileLookup": True,
            "pathGlobFilter": "*.csv",
            "ignoreCorruptFiles": skip_corrupt,
        }
        self._text = spark.read.options(**self._listing).text(root, lineSep="\n")
        header_lines = (
            None if skip_corrupt else self._peeked_openings()
        ) or self._scanned_openings()
        header = F.transform(
            F.split("opening", _COMMA_OUTSIDE_QUOTES),
            lambda name: F.btrim(name, F.lit('"')),
        )
        self.headers = self._with_path(
            header_lines.dropna(subset="opening").select("uri", header.alias("header"))
        )

    def _peeked_openings(self) -> DataFrame | None:
        """Read each file's header line (``opening``) from its first bytes. Return None unless Python can access all."""
        listing = (
            self._spark.read.format("binaryFile")
            .options(**self._listing)
            .load(self._root)
        )
        uris = listing.select(F.col("_metadata.file_path").alias("uri")).filter(
            _is_unmerged("uri")
        )
        schema = "uri string, opening string, was_reached boolean"
        num_partitions = get_shuffle_partitions(self._spark)
        header_lines = checkpoint(
            uris.coalesce(num_partitions).mapInArrow(with_first_lines, schema)
        )
        return (
            None
            if header_lines.agg(F.count_if(~F.col("was_reached"))).first()[0]
            else header_lines
        )

    def _scanned_openings(self) -> DataFrame:
        """Scan all files and return the header line (``opening``) of each fully readable one."""
        is_candidate = (F.col("line.block") == 0) & F.col("value").rlike(r"\S")
        header_line = F.substring_index(
            F.min_by("value", F.when(is_candidate, F.col("line.row"))), "\r", 1
        )
        file_stats = (
            _with_line_position(self._text, "value", "_metadata.file_size")
            .groupBy("uri", "file_size")
            .agg(
                header_line.alias("opening"),
                F.sum(F.octet_length("value") + 1).alias("bytes_read"),
            )
        )
        return checkpoint(
            file_stats.filter(
                F.col("bytes_read") + len(codecs.BOM_UTF8) >= F.col("file_size")
            )
        )

    @cached_property
    def _is_split(self) -> Column:
        """Predicate for files to split at line breaks. Spark applies it to the file listing, before opening any file.

        Only the URIs of multiline files larger than one input partition are collected to the driver.
        """
        if self._multiline is not None:
            return F.lit(not self._multiline)
        is_large = F.col("_metadata.file_size") > get_max_partition_bytes(self._spark)
        has_unbalanced_quotes = F.col("value").contains('"') & ~F.col("value").rlike(
            _BALANCED_QUOTES_PATTERN
        )
        large_file_lines = self._text.filter(
            is_large & _is_unmerged("_metadata.file_path")
        )
        multiline_files = (
            large_file_lines.filter(has_unbalanced_quotes)
            .select("_metadata.file_path")
            .distinct()
            .collect()
        )
        return is_large & ~F.col("_metadata.file_path").isin(
            [uri for (uri,) in multiline_files]
        )

    def files(self) -> DataFrame:
        """Return the ``path`` of every file, including empty and corrupt ones."""
        return self._with_path(
            get_input_file_uris(self._text).filter(_is_unmerged("uri"))
        ).select("path")

    def select(self, **columns: Column) -> DataFrame:
        """Return one row per record: ``path``, ``header``, a sortable ``line`` and the requested columns as strings.

        Each keyword maps an output column to a header name, given as a literal or an expression over ``header``.
        Columns missing from a file are null.
        """
        raw_cols = [
            f"c{index}"
            for index in range(
                self.headers.agg(F.max(F.size("header"))).first()[0] or 1
            )
        ]

        def read_lines(file_filter: Column, multiline: bool) -> DataFrame:
            reader = self._spark.read.schema(
                ", ".join(f"{name} string" for name in raw_cols)
            )
            lines = (
                reader.options(**_CSV_OPTIONS, **self._listing, multiLine=multiline)
                .csv(self._root)
                .filter(file_filter)
            )
            return _with_line_position(lines, F.array(*raw_cols).alias("cells"))

        # Spark skips whitespace-only lines only when multiLine is off.
        is_blank = (F.trim(F.col("cells")[0]) == "") & (
            F.size(F.array_compact("cells")) == 1
        )
        unsplit_lines = read_lines(~self._is_split, multiline=True).filter(
            ~is_blank.eqNullSafe(True)
        )
        all_lines = read_lines(self._is_split, multiline=False).union(unsplit_lines)
        col_indexes = {
            name: F.array_position("header", field).cast("int") - 1
            for name, field in columns.items()
        }
        joined = Lookup(self.headers.withColumns(col_indexes), ["uri"]).join(
            all_lines, "cells"
        )
        return joined.select(
            "path",
            "header",
            "line",
            *[F.get("cells", F.col(name)).alias(name) for name in columns],
        )

    def read(self, column_types: Mapping[str, str]) -> DataFrame:
        """Read columns by header name and cast them to the given types. Values that fail to cast become null."""
        raw_df = self.select(**{name: F.lit(name) for name in column_types})
        return raw_df.withColumns(
            {name: F.col(name).try_cast(dtype) for name, dtype in column_types.items()}
        )

    def _with_path(self, files: DataFrame) -> DataFrame:
        return files.withColumn(
            "path", relative_path(self._spark, self._root, decode_uri("uri"))
        )


def _is_unmerged(uri: str) -> Column:
    return ~file_name(uri).contains("merged")


def _with_line_position(lines: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``columns`` of unmerged files with their ``uri`` and a ``line`` that sorts in file order across splits."""
    line = F.struct(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    unmerged_lines = lines.filter(_is_unmerged("_metadata.file_path"))
    return unmerged_lines.select(
        F.col("_metadata.file_path").alias("uri"), line.alias("line"), *columns
    )
