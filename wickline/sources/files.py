"""File operations that DataFrame readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a class by name in the session's JVM."""
    return getattr(spark.sparkContext._jvm, name)


def get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = get_java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI, which resolves the same way in every process."""
    fs, path = get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = get_filesystem_and_path(spark, location)
    return fs.exists(path)


def make_directory(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)


def list_entry_names(
    spark: SparkSession, folder: str, like: str = "*"
) -> Iterator[str]:
    """Return a folder's sorted entry names, fetched lazily from the JVM. A missing folder yields nothing."""
    fs, pattern = get_filesystem_and_path(spark, f"{folder}/{like}")
    return (entry.getPath().getName() for entry in fs.globStatus(pattern) or [])


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob of one or more levels, relative to ``folder``."""
    fs, glob = get_filesystem_and_path(spark, f"{folder}/{pattern}")
    paths = get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(glob)
    )
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(paths[i].toString().split("/")[-depth:]) for i in range(len(paths))
    )


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of a folder, in bytes."""
    fs, path = get_filesystem_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum input partition size for splittable files, in bytes."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return get_java_class(
        spark, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(setting)


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small text file."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, path = get_filesystem_and_path(spark, location)
    stream = fs.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    fs, path = get_filesystem_and_path(spark, source)
    if not fs.rename(path, get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a file or folder. Use only on paths that the caller created."""
    fs, path = get_filesystem_and_path(spark, location)
    fs.delete(path, True)


def list_files(spark: SparkSession, *roots: str) -> DataFrame:
    """List non-empty files under ``roots`` as ``path``, ``size_bytes`` and ``modified_at``, without reading them."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(roots))
    )
    return listing.select(
        "path",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def list_relative_files(spark: SparkSession, root: str) -> DataFrame:
    """List the relative ``path`` and ``size_bytes`` of every file under ``root``, including empty files."""
    listing = list_files(spark, root)
    sizes = listing.select(
        relative_path(spark, root, F.col("path")).alias("path"), "size_bytes"
    )
    all_paths = get_input_file_uris(listing).select(
        relative_path(spark, root, decode_uri("uri")).alias("path")
    )
    return all_paths.join(sizes, "path", "left").fillna({"size_bytes": 0})


def get_input_file_uris(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``df``, including the empty files that the scan skips."""
    return df.sparkSession.createDataFrame(
        pa.table({"uri": pa.array(df.inputFiles(), pa.string())})
    )


def decode_uri(uri: str) -> Column:
    """Decode a column of percent-encoded URIs, preserving literal plus signs."""
    return F.url_decode(F.replace(F.col(uri), F.lit("+"), F.lit("%2B")))


def relative_path(spark: SparkSession, root: str, full_path: Column) -> Column:
    """Strip the scheme, host and ``root`` prefix from a fully qualified path."""
    fs, path = get_filesystem_and_path(spark, root)
    prefix = fs.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    return F.substr(
        F.regexp_replace(full_path, r"\A[^:/]+:(//[^/]*)?", ""), F.lit(len(prefix) + 1)
    )
