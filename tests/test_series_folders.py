"""Tests for the cost of writing and listing a partitioned CSV directory with many short series."""

from pathlib import Path

from tests.support import collect_task_metrics
from wickline.sources.csv_files import read_series, write_series


def test_short_series_is_written_to_single_file(spark, out):
    for value in (1, 2):
        write_series(
            spark.range(3).selectExpr("string(id) AS key", f"{value} AS v"),
            out,
            ["key"],
            ["v"],
            ["v"],
        )
    assert [path.read_text() for path in Path(out).glob("key=*/*")] == ["v\n2\n"] * 3


def test_partition_listing_uses_few_tasks_per_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for key in range(40 * cores):
        (tmp_path / f"key={key}").mkdir()
        (tmp_path / f"key={key}/part.csv").write_text("v\n1\n")
    loaded_dfs = []
    assert (
        len(
            collect_task_metrics(
                spark,
                lambda: loaded_dfs.append(
                    read_series(spark, str(tmp_path), ["key"], "v int")
                ),
            )
        )
        <= 4 * cores
    )
    assert loaded_dfs[0].count() == 40 * cores
