"""Tests for table storage, CSV I/O, ad hoc SQL and the shared checkpoint directory."""

import math
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from tests.support import (
    INF,
    NAN,
    SimulatedCrash,
    assert_same_rows,
    collect_by_key,
    read_csv_rows,
    plan_text,
    collect_rows,
    measure_row_metrics,
)
from wickline.plans.access.database import database_round_trip
from wickline.plans.access.views import sql_views
from wickline.session import checkpoint, scratch_folder, get_shared_folder
from wickline.sources import files
from wickline.sources.csv_files import CsvTree, read_series, write_series
from wickline.sources.inputs import load
from wickline.sources.tables import Table, list_committed_writes


def make_key_value_df(spark, *rows):
    return spark.sql(f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS t(k, v)")


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()))


def make_partitioned_table(spark, folder):
    return Table(spark, folder, "k int, v int", ["k"], {"tens": F.expr("k div 10")})


def data_files(folder):
    return set(Path(folder).rglob("*.parquet"))


class TestTable:
    @pytest.mark.parametrize("partitioned", [False, True])
    def test_upsert_keeps_latest_write_per_key(self, spark, out, partitioned):
        table = (
            make_partitioned_table(spark, out)
            if partitioned
            else Table(spark, out, "k int, v int", ["k"])
        )
        assert read_sorted_rows(table) == []
        table.seeded(make_key_value_df(spark, (1, 1), (2, 1), (30, 1))).seeded(
            make_key_value_df(spark, (9, 9))
        )
        snapshot_df = table.read()
        table.upsert(make_key_value_df(spark, (1, 3), (2, 2)))
        assert snapshot_df.count() == 3
        table.upsert(make_key_value_df(spark, (2, 0), (40, 1)))
        assert read_sorted_rows(table) == [(1, 3), (2, 0), (30, 1), (40, 1)]

    def test_upsert_replaces_all_rows_with_matching_keys(self, spark, out):
        table = make_partitioned_table(spark, out).seeded(
            make_key_value_df(spark, (1, 1), (1, 2), (3, 1))
        )
        table.upsert(make_key_value_df(spark, (1, 3), (2, 2)))
        table.upsert(make_key_value_df(spark, (2, 3), (2, 4)))
        assert read_sorted_rows(table) == [(1, 3), (2, 3), (2, 4), (3, 1)]

    def test_failed_write_leaves_table_unchanged(self, spark, out, stop_at):
        table = make_partitioned_table(spark, out).seeded(
            make_key_value_df(spark, (1, 1), (11, 1))
        )
        failing_df = spark.range(0, 4, 1, 4).selectExpr(
            "id AS k", "if(id = 3, raise_error('stop'), 7) AS v"
        )
        with pytest.raises(Exception, match="stop"):
            table.append(failing_df)
        stop_at("out")
        with pytest.raises(SimulatedCrash):
            table.upsert(make_key_value_df(spark, (1, 5), (11, 5)))
        assert read_sorted_rows(table) == [(1, 1), (11, 1)]
        table.upsert(make_key_value_df(spark, (2, 2)))
        assert read_sorted_rows(table) == [(1, 1), (2, 2), (11, 1)]

    def test_labeled_writes_are_idempotent(self, spark, out):
        for batch_id in (1, 2, 2, 3):
            make_partitioned_table(spark, out).append(
                make_key_value_df(spark, (batch_id, 0)), f"batch-{batch_id}"
            )
        make_partitioned_table(spark, out).upsert(
            make_key_value_df(spark, (1, 9)), "batch-3"
        )
        assert read_sorted_rows(make_partitioned_table(spark, out)) == [
            (1, 0),
            (2, 0),
            (3, 0),
        ]

    def test_upsert_rewrites_only_affected_partitions_and_read_is_plain_scan(
        self, spark, out
    ):
        table = make_partitioned_table(spark, out).seeded(
            spark.range(50).selectExpr("id AS k", "0 AS v")
        )
        table.append(make_key_value_df(spark, (15, 1), (25, 1)))
        files_before = data_files(out)
        table.upsert(make_key_value_df(spark, (12, 2)))
        assert [path.parent.name for path in data_files(out) - files_before] == [
            "tens=1"
        ]
        assert read_sorted_rows(table) == sorted(
            [(k, 2 * (k == 12)) for k in range(50)] + [(15, 1), (25, 1)]
        )
        assert not re.search("Join|Exchange|Union", plan_text(table.read()))

    def test_writer_cleans_up_only_its_own_superseded_files(self, spark, out):
        make_partitioned_table(spark, out).replace(
            make_key_value_df(spark, (1, 0), (91, 0))
        )
        prior_files = data_files(out)
        table = make_partitioned_table(spark, out)
        table.replace(make_key_value_df(spark, (1, 0)))
        for value in range(1, 7):
            table.upsert(make_key_value_df(spark, (1, value)))
        assert prior_files < data_files(out) and len(data_files(out) - prior_files) == 2
        assert (
            read_sorted_rows(make_partitioned_table(spark, out)) == [(1, 6)]
            and len(list_committed_writes(spark, out)) == 4
        )


class TestSeriesFolders:
    def test_edge_case_keys_and_values_round_trip(self, spark, out):
        keys = ["", "007", "a/b", "a b+c", "50%25", "k=v", "Ø😀", "_x", "*", ".."]
        texts = [
            'say "a,b"',
            " pad ",
            "two\nlines",
            "back\\slash\\",
            "#x",
            None,
            "Ø",
            "'",
            "a\r\nb",
            "x",
        ]
        values = [
            NAN,
            INF,
            -INF,
            None,
            5e-324,
            1.7976931348623157e308,
            0.1,
            -0.0,
            1 / 3,
            1.0,
        ]
        df = spark.createDataFrame(
            list(zip(keys, texts, values)), "key string, text string, value double"
        )
        write_series(df, out, ["key"], ["text"], ["text", "value"])
        assert_same_rows(
            read_series(spark, out, ["key"], "text string, value double"),
            collect_rows(df),
        )

    def test_long_series_is_split_into_ordered_files(self, spark, out):
        df = spark.range(5000).select(
            F.lit("hot").alias("key"), (F.col("id") * 7919 % 5000).alias("t")
        )
        write_series(df, out, ["key"], ["t"], ["t"])
        assert len(list(Path(out).rglob("*.csv"))) > 1
        assert [int(row["t"]) for row in read_csv_rows(out)] == list(range(5000))


class TestCsvTree:
    @pytest.fixture
    def root(self, tmp_path):
        contents = {
            "a.csv": 'X,Y\n1,"p,""q""\nr"\n',
            "sub dir/deep+ø/b.csv": '﻿"Z,1",Y,"X"\r\n0,s,2\r\n0,t,junk\r\n',
            "c.csv": "\nX\n3\n",
            "headed_only.csv": "X,Y\n",
            "empty.csv": "",
            "all_merged.csv": "X\n9\n",
            "old.csv.bak": "X\n9\n",
        }
        for name, text in contents.items():
            (tmp_path / "my tree" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "my tree" / name).write_bytes(text.encode())
        return str(tmp_path / "my tree")

    def test_reads_each_file_using_its_own_header(self, spark, root):
        lines_df = (
            CsvTree(spark, root)
            .read({"X": "int", "Y": "string"})
            .orderBy("path", "line")
        )
        assert [tuple(row) for row in lines_df.select("path", "X", "Y").collect()] == [
            ("a.csv", 1, 'p,"q"\nr'),
            ("c.csv", 3, None),
            ("sub dir/deep+ø/b.csv", 2, "s"),
            ("sub dir/deep+ø/b.csv", None, "t"),
        ]

    def test_empty_files_are_listed(self, spark, root):
        paths = {row.path for row in CsvTree(spark, root).files().collect()}
        assert paths == {
            "a.csv",
            "c.csv",
            "empty.csv",
            "headed_only.csv",
            "sub dir/deep+ø/b.csv",
        }

    def test_split_file_preserves_header_and_line_order(self, spark, tmp_path, setting):
        (tmp_path / "long.csv").write_text(
            "Y,X\n" + "".join(f"a,{n}\n" for n in range(3000))
        )
        setting("spark.sql.files.maxPartitionBytes", "2000")
        lines_df = CsvTree(spark, str(tmp_path)).read({"X": "int"})
        assert [row.X for row in lines_df.orderBy("line").collect()] == list(
            range(3000)
        )
        assert lines_df.select("line.block").distinct().count() > 5

    def test_reading_headers_avoids_extra_full_scan(self, spark, tmp_path):
        (tmp_path / "long.csv").write_text("Y,X\n" + "a,1\n" * 50_000)
        metrics = measure_row_metrics(
            spark,
            lambda: CsvTree(spark, str(tmp_path))
            .read({"X": "int"})
            .agg(F.sum("X"))
            .first(),
        )
        assert 50_000 <= metrics.read < 50_010

    @pytest.mark.parametrize("spanning", ["spanning.csv", "sub dir/ø+%20.csv"])
    def test_multiline_file_leaves_other_files_splittable(
        self, spark, tmp_path, setting, spanning
    ):
        (tmp_path / spanning).parent.mkdir(exist_ok=True)
        for name, text in {"plain.csv": '"a,b"', spanning: '"a\nb"'}.items():
            (tmp_path / name).write_text(
                "Y,X\n  \n" + "".join(f"{text},{n}\n" for n in range(1000))
            )
        setting("spark.sql.files.maxPartitionBytes", "2000")
        lines_df = CsvTree(spark, str(tmp_path)).read({"X": "int", "Y": "string"})
        file_stats = (
            lines_df.groupBy("path", "Y")
            .agg(F.sum("X"), F.count_distinct("line.block") > 1)
            .orderBy("path")
            .collect()
        )
        assert file_stats == [
            ("plain.csv", "a,b", 499_500, True),
            (spanning, "a\nb", 499_500, False),
        ]

    def test_reads_headers_from_hadoop_filesystem(self, spark, root):
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        hadoop_conf.set(
            "fs.viewfs.mounttable.far.link./top", Path(root).parent.as_uri()
        )
        local_df, viewfs_df = (
            CsvTree(spark, folder).headers.drop("uri")
            for folder in (root, "viewfs://far/top/my tree")
        )
        assert_same_rows(viewfs_df, collect_rows(local_df))

    def test_skip_corrupt_drops_all_rows_of_partially_readable_file(
        self, spark, tmp_path
    ):
        for name in ("sound.csv", "damaged.csv"):
            files.write_text(spark, f"{tmp_path}/{name}", "X\n" + "1\n" * 200_000)
        # Corrupt one byte so the file fails checksum verification.
        with (tmp_path / "damaged.csv").open("r+b") as corrupt_file:
            corrupt_file.seek(390_000)
            corrupt_file.write(b"2")
        lines_df = CsvTree(spark, str(tmp_path), skip_corrupt=True).read({"X": "int"})
        assert collect_rows(lines_df.groupBy("path").count()) == [
            {"path": "sound.csv", "count": 200_000}
        ]

    def test_list_relative_files_includes_empty_files(self, spark, root):
        sizes = {
            row.path: row.size_bytes
            for row in files.list_relative_files(spark, root).collect()
        }
        assert (len(sizes), sizes["empty.csv"], sizes["sub dir/deep+ø/b.csv"]) == (
            7,
            0,
            33,
        )


class TestAdHocSql:
    @pytest.fixture
    def data(self, make_data):
        # The password hash is a dummy value.
        return make_data(
            ohlcv=[{"ts": 1}],
            app_users=[{"id": "u", "email": "u@a.example", "password_hash": "made-up"}],
        )

    def test_parameter_binding_prevents_sql_injection(self, spark, data):
        query = "SELECT id FROM ohlcv WHERE coin = :coin;"
        assert list(
            collect_by_key(sql_views(spark, data, query, {"coin": "AAA"}), "id")
        ) == [1]
        assert sql_views(spark, data, query, {"coin": "x' OR '1' = '1"}).isEmpty()

    def test_password_hashes_cannot_be_queried(self, spark, data):
        with pytest.raises(AnalysisException):
            sql_views(spark, data, "SELECT password_hash FROM app_users")
        with pytest.raises(AnalysisException):
            sql_views(
                spark,
                data,
                f"SELECT password_hash FROM parquet.`{data}/app_users.parquet`",
            )

    def test_rejects_write_queries_and_leaves_no_temp_views(self, spark, data):
        with pytest.raises(ParseException):
            sql_views(spark, data, "INSERT INTO ohlcv SELECT * FROM ohlcv")
        assert spark.catalog.listTables() == []


class TestSharedFolder:
    def test_checkpoint_uses_configured_directory(self, spark):
        checkpoint(spark.range(3))
        assert (
            spark.conf.get("spark.checkpoint.dir")
            in spark.sparkContext.getCheckpointDir()
        )

    def test_size_estimates_stay_bounded_across_iterative_joins(self, spark):
        df = spark.range(3)
        for _ in range(10):
            df = checkpoint(df.join(df, "id"))
        assert (
            df.count() == 3
            and df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 1 << 512
        )

    def test_cluster_requires_checkpoint_directory(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))

    def test_scratch_folder_cleanup_preserves_parent(self, spark):
        with scratch_folder(spark) as folder:
            spark.range(3).write.parquet(f"{folder}/rows")
        assert not Path(folder).exists() and Path(folder).parent.exists()
