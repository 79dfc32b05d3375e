"""Tests for replaying recorded API responses that span many row groups."""

import json

import pyarrow as pa
from pyspark.sql import functions as F

from wickline.sources import fetching
from wickline.sources.provider import ProviderResponse, RateLimitConfig

BODY_BYTES = 128 * 64


def answers(spark, n_pages, per_page):
    """Build responses for one series, with synthetic hex bodies and the response ID as the HTTP status."""
    body_expr = "array_join(transform(sequence(1, 128), part -> sha2(concat(id, '-', part), 256)), '') AS body"
    field_exprs = [
        "'AAA' AS symbol",
        "'daily' AS timeframe",
        "int(id) AS http_status",
        "5 AS page_limit",
    ]
    return spark.range(n_pages * per_page).selectExpr(
        "id AS response_id", f"id % {n_pages} AS to_ts", body_expr, *field_exprs
    )


def test_replay_does_not_decode_a_row_group_per_page(spark):
    n_pages, pool = 600, pa.default_memory_pool()
    with fetching.replaying(answers(spark, n_pages, per_page=1)) as provider:
        bytes_before = pool.total_bytes_allocated()
        assert all(
            provider("AAA", "daily", to_ts).http_status == to_ts
            for to_ts in reversed(range(n_pages))
        )
        assert pool.total_bytes_allocated() - bytes_before < 10 * n_pages * BODY_BYTES


def test_replay_preserves_response_order_across_row_groups(spark):
    with fetching.replaying(answers(spark, n_pages=3, per_page=200)) as provider:
        for to_ts in (1, 2, 0):
            statuses = [provider("AAA", "daily", to_ts).http_status for _ in range(201)]
            assert statuses == [*range(to_ts, 600, 3), None]
        for unknown_page in (("daily", -1), ("daily", 3), ("hourly", 1)):
            assert provider("AAA", *unknown_page) == ProviderResponse()


def test_each_bucket_is_fetched_by_one_connection_in_series_order(spark):
    cursors_df = spark.range(60).selectExpr(
        "concat('S', id) AS symbol", "'daily' AS timeframe", "9 AS cursor"
    )
    ranges_df = fetching.with_bucket(fetching.build_full_ranges(cursors_df))
    empty_response = ProviderResponse(200, json.dumps({"Data": []}))
    pages_df = fetching.fetch_pages(
        lambda *_: empty_response, ranges_df, RateLimitConfig(0, connections=3)
    )
    fetched_rows = (
        fetching.with_bucket(pages_df)
        .select(F.spark_partition_id(), "bucket", "symbol")
        .collect()
    )
    assert len(fetched_rows) == 60 and fetched_rows == sorted(fetched_rows)
    assert len({row[:2] for row in fetched_rows}) == len(
        {row.bucket for row in fetched_rows}
    )
