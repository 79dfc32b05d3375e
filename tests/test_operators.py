"""Compare operators with brute-force results, using skewed keys and slices small enough to exercise boundaries."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    measure_row_metrics,
)
from wickline.operators import budget
from wickline.operators.asof import asof_join
from wickline.operators.budget import allocate_budget
from wickline.operators.lookup import Lookup
from wickline.operators.ranking import keep_first, keep_last, top_n
from wickline.operators.reduction import compute_covering_ranges, within
from wickline.operators.scans import (
    overall,
    preceding,
    running,
    with_window_aggregates,
    with_sliding_windows,
    with_sorted_slices,
)


def make_df(spark, rows, schema=None):
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema)


def skewed_key(rng):
    return rng.choice(["hot"] * 6 + ["warm", "cold", None])


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(7)
    timestamps = rng.sample(range(-400, 3000), 1500)
    rows = [
        {"key": skewed_key(rng), "t": t, "v": rng.choice([None, rng.randint(-9, 9)])}
        for t in timestamps
    ]
    return make_df(spark, rows)


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        [
            {"k": None, "seq": 1, "a": 1.0, "b": None},
            {"k": None, "seq": 2, "a": None, "b": "x"},
        ],
    )
    assert collect_rows(keep_last(df, ["k"], "seq").drop("k")) == [
        {"seq": 2, "a": None, "b": "x"}
    ]
    assert collect_rows(keep_first(df, ["k"], "seq").drop("k")) == [
        {"seq": 1, "a": 1.0, "b": None}
    ]


@pytest.mark.parametrize(("n", "partitions"), [(1, 8), (40, 8), (1001, 8), (40, 2000)])
def test_top_n_matches_row_number_ranking(spark, setting, n, partitions):
    setting("spark.sql.shuffle.partitions", str(partitions))
    df = spark.range(4000).select((F.col("id") % 7 > 0).alias("key"), "id")
    ranked_df = df.withColumn(
        "position", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    )
    assert_same_rows(
        top_n(df, ["key"], [F.desc("id")], n),
        collect_rows(ranked_df.filter(F.col("position") <= n)),
    )


@pytest.mark.parametrize("slices", ["fixed", "sampled"])
def test_window_aggregates_match_native_window(points, slices):
    fixed_slices_df = points.withColumn("slice", F.floor(F.col("t") / 37))
    sliced_df = (
        fixed_slices_df
        if slices == "fixed"
        else with_sorted_slices(points, ["key", "t"])
    )
    aggregates = {
        "total": running(F.sum, "v"),
        "best": preceding(F.max, "v"),
        "least": overall(F.min, "v"),
    }
    key_window = Window.partitionBy("key")
    expected_columns = {
        "total": F.sum("v").over(key_window.orderBy("t")),
        "best": F.max("v").over(
            key_window.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
        ),
        "least": F.min("v").over(key_window),
    }
    assert_same_rows(
        with_window_aggregates(sliced_df, ["key"], ["t"], "slice", **aggregates).drop(
            "slice"
        ),
        collect_rows(points.withColumns(expected_columns)),
    )


@pytest.mark.parametrize("block", [7, 100])
def test_sliding_windows_match_native_window(points, block):
    def build_aggregates(window):
        return {"total": F.sum("v").over(window.rangeBetween(-20, 3))}

    expected_df = points.withColumns(
        build_aggregates(Window.partitionBy("key").orderBy("t"))
    )
    assert_same_rows(
        with_sliding_windows(
            points, ["key"], "t", build_aggregates, before=20, after=3, block=block
        ),
        collect_rows(expected_df),
    )


def test_asof_join_matches_latest_fact_at_or_before_row_time(spark):
    rng = random.Random(3)
    facts = [
        {
            "key": skewed_key(rng),
            "since": rng.randint(-30, 60) * 5,
            "n": n,
            "v": rng.choice([None, n]),
        }
        for n in range(120)
    ]
    facts += [facts[0], {"key": "hot", "since": None, "n": 999, "v": 1}]
    rows = [
        {
            "id": n,
            "key": skewed_key(rng),
            "t": rng.choice([None, 100, rng.randint(-200, 400)]),
        }
        for n in range(600)
    ]

    def get_latest_fact(row):
        candidates = [
            f
            for f in facts
            if None not in (row["key"], row["t"], f["since"]) and f["key"] == row["key"]
        ]
        latest = max(
            (f for f in candidates if f["since"] <= row["t"]),
            key=lambda f: (f["since"], f["n"]),
            default=None,
        )
        return latest and {name: latest[name] for name in ("since", "n", "v")}

    joined_df = asof_join(
        make_df(spark, rows),
        make_df(spark, facts),
        ["key"],
        "t",
        "since",
        "fact",
        "n",
        slice_width=11,
    )
    assert collect_by_key(joined_df, "id") == {
        row["id"]: row | {"fact": get_latest_fact(row)} for row in rows
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_is_broadcast_only_within_size_limit(spark, points, how):
    lookup_df = make_df(
        spark, [{"key": "hot", "note": "a"}, {"key": "absent", "note": "b"}]
    )
    expected = collect_rows(points.join(lookup_df, "key", how))
    for max_bytes, expect_broadcast in ((1_000, True), (10, False)):
        joined_df = Lookup(lookup_df, ["key"], max_bytes).join(points, "t", how)
        assert (
            "strategy=broadcast"
            in joined_df._jdf.queryExecution().analyzed().toString()
        ) == expect_broadcast
        assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_large_lookup_salts_only_hot_keys(spark, setting, how):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "24")
    skewed_df = spark.range(150_000).selectExpr(
        "int(if(id % 3 = 0, 7, id)) AS key", "id"
    )
    lookup_df = spark.range(50_000).selectExpr("id AS key", "-id AS value")
    joined_df = Lookup(lookup_df, ["key"], max_bytes=10).join(skewed_df, "id", how)
    expected_df = skewed_df.join(lookup_df, "key", how)

    def compute_checksum(df):
        return df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first()

    assert compute_checksum(joined_df) == compute_checksum(expected_df)
    assert (
        measure_row_metrics(spark, lambda: compute_checksum(joined_df)).shuffled
        < 1.01
        * measure_row_metrics(spark, lambda: compute_checksum(expected_df)).shuffled
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 25_000
    )


def test_covering_ranges_exclude_gaps_around_outliers(spark):
    values = [-(2**63), 5, 6, 9, 2**63 - 1, None]
    df = spark.createDataFrame([(value,) for value in values], "n long")
    assert compute_covering_ranges(df, "n") == [
        (-(2**63), -(2**63)),
        (5, 9),
        (2**63 - 1, 2**63 - 1),
    ]
    assert compute_covering_ranges(df.filter("n BETWEEN 0 AND 9"), "n") == [
        (5, 6),
        (9, 9),
    ]
    assert compute_covering_ranges(
        df.filter("n BETWEEN 0 AND 9"), "n", worth_skipping=3
    ) == [(5, 9)]
    assert (
        compute_covering_ranges(df.limit(0), "n") == []
        and df.filter(within("n", [])).isEmpty()
    )
    sparse_df = spark.range(5_000).select(F.xxhash64("id").alias("n"))
    ranges = compute_covering_ranges(sparse_df, "n")
    assert len(ranges) <= 33 and sparse_df.filter(within("n", ranges)).count() == 5_000


def test_rejected_claim_does_not_consume_budget(spark):
    amounts = [250.0, None, 250.0, 250.0, 200.0, 100.0, 50.0]
    claims_df = make_df(
        spark,
        [{"key": "a", "n": n, "amount": a, "charge": a} for n, a in enumerate(amounts)],
    )
    allocated_df = allocate_budget(
        claims_df, make_df(spark, [{"key": "b", "spent": 1.0}]), ["key"], "n", 1000.0
    )
    assert [row["spent_after"] for row in collect_rows(allocated_df.orderBy("n"))] == [
        250,
        250,
        500,
        750,
        950,
        950,
        1000,
    ]


@pytest.mark.parametrize("refunds", [False, True])
def test_budget_allocation_for_hot_keys_is_exact_across_batches(spark, refunds):
    rng = random.Random(5)
    claims = []
    for n in sorted(rng.sample(range(1 << 23), 700)):
        amount = rng.choice([None, rng.uniform(0, 0.01), rng.uniform(0, 30)])
        charge = rng.choice([0.0, -0.3 * refunds] + [amount or 5.0] * 6)
        claims.append(
            {
                "key": skewed_key(rng) or "rare",
                "n": n,
                "amount": amount,
                "charge": charge,
            }
        )

    spent = defaultdict(float, hot=400.0)
    expected = {}
    for claim in claims:
        spent_before = spent[claim["key"]]
        if claim["amount"] is not None and spent_before + claim["amount"] <= 1000:
            spent[claim["key"]] += claim["charge"]
        expected[claim["n"]] = claim | {
            "spent_before": spent_before,
            "spent_after": spent[claim["key"]],
        }

    initial_spend_df = make_df(spark, [{"key": "hot", "spent": 400.0}])
    allocated_df = allocate_budget(
        make_df(spark, claims),
        initial_spend_df,
        ["key"],
        "n",
        1000.0,
        first_wave=10,
        later_wave=70,
    )
    assert collect_by_key(allocated_df, "n") == expected


@pytest.mark.parametrize("constant", [True, False])
def test_many_batches_need_few_passes_and_match_sequential_loop_exactly(
    spark, monkeypatch, constant
):
    rng, spent, expected = random.Random(1), 0.0, []
    amounts = [0.01 if constant else rng.uniform(0, 0.02) for _ in range(110_000)]
    for amount in amounts:
        expected.append(spent := spent + amount if spent + amount <= 1000 else spent)
    passes = []
    monkeypatch.setattr(
        budget, "Lookup", lambda *args: passes.append(1) or Lookup(*args)
    )
    claims_df = make_df(
        spark,
        [{"key": "a", "n": n, "amount": a, "charge": a} for n, a in enumerate(amounts)],
    )
    allocated_df = allocate_budget(
        claims_df,
        make_df(spark, [{"key": "b", "spent": 1.0}]),
        ["key"],
        "n",
        1000.0,
        later_wave=250,
    )
    assert [
        row["spent_after"] for row in collect_rows(allocated_df.orderBy("n"))
    ] == expected and len(passes) <= 12
