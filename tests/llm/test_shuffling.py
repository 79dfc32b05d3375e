import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    edge_case_documents,
    read_table,
    text,
)
from wickline.llm import queries, rows, shuffling


def assert_balanced_contiguous_shards(sharded_rows, num_shards):
    sizes = Counter(row.shard for row in sharded_rows)
    assert (
        sorted(sizes) == list(range(num_shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert to_multiset((row.shard, row.slot) for row in sharded_rows) == to_multiset(
        (s, slot) for s in sizes for slot in range(sizes[s])
    )


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(shuffling.fisher_yates([0, 1, 2], rng)) for _ in range(6_000)
    )
    assert len(permutation_counts) == 6 and all(
        900 < count < 1_100 for count in permutation_counts.values()
    )


def test_preserves_edge_case_rows_and_writes_files_in_slot_order(spark, out):
    docs_df = make_documents_df(
        spark, [(n, text(n, 20)) for n in range(200)] + edge_case_documents()
    ).withColumn("shard", F.lit("old"))
    written_df = shuffling.write_shards(docs_df, out, shards=3, bucket_bytes=40_000)
    assert to_multiset(written_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("shard")
    )
    assert_balanced_contiguous_shards(written_df.collect(), 3)
    part_files = sorted(Path(out, "shard=1").glob("*.parquet"))
    slots = [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ]
    assert len(part_files) > 1 and slots == list(range(len(slots)))


def test_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(num_partitions, seed):
        sharded_df = shuffling.shuffle_into_shards(
            spark.range(2_000).repartition(num_partitions), 2, seed, 50_000
        )
        return [
            row.id
            for row in sorted(
                sharded_df.collect(), key=lambda row: (row.shard, row.slot)
            )
        ]

    baseline_ids = get_shuffled_ids(2, seed=1)
    assert baseline_ids == get_shuffled_ids(5, seed=1) != get_shuffled_ids(2, seed=2)
    assert abs(np.corrcoef(baseline_ids, range(2_000))[0, 1]) < 0.08


def test_duplicate_rows_are_distributed_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(rows, "_COPIES_PER_TASK", 700)
    duplicates_df = spark.range(3_000).select(
        F.lit(7).alias("id"), F.create_map(F.lit("a"), F.lit(1)).alias("tags")
    )
    sharded_rows = (
        shuffling.shuffle_into_shards(duplicates_df, 6)
        .withColumn("bucket", F.spark_partition_id())
        .collect()
    )
    assert (
        len(sharded_rows) == 3_000
        and max(Counter(row.bucket for row in sharded_rows).values()) < 600
    )
    assert_balanced_contiguous_shards(sharded_rows, 6)


def test_empty_input_returns_no_rows(spark, out):
    assert (
        shuffling.write_shards(make_documents_df(spark, []), out, shards=2).count() == 0
    )


def test_report_covers_every_sample_document(spark, small):
    report = queries.shuffled_shards(spark, small).collect()
    encoded_docs = [
        (doc["doc_id"], doc["text"].encode()) for doc in read_table(small, "documents")
    ]
    assert to_multiset(row[:3] for row in report) == to_multiset(
        (n, len(data) + 1, zlib.crc32(data)) for n, data in encoded_docs
    )
    assert_balanced_contiguous_shards(report, 16)
