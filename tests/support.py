"""Test helpers for building small input tables and comparing results."""

import csv
import json
import math
import tempfile
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.domain import DEFAULT_AS_OF, PRICES
from wickline.expected import expected_sql
from wickline.sources.files import get_java_class
from wickline.sources.schemas import SCHEMAS

NOW = DEFAULT_AS_OF
NAN, INF = math.nan, math.inf

# Default values for non-nullable columns, which tests can override. IDs are auto-incremented.
_DEFAULTS = {
    "coins": {"alias": "alpha", "name": "Alpha"},
    "raw_candles": {"path": "raw/hourly/aaa_inr_hourly.csv"},
    "stored_candles": {
        "path": "archive/hourly/a.csv",
        "layer": "archive",
        "symbol": "AAA",
        "timeframe": "hourly",
    },
    "ohlcv": {"coin": "AAA", "timeframe": "hourly"},
    "api_responses": {
        "run_id": 1,
        "provider": "feed1",
        "fetched_at": 0,
        "http_status": 200,
    },
    "quotes": {"provider": "feed1", "pair": "AAAUSDT", "quoted_at": 0},
    "app_requests": {"received_at": 0},
    "predictions": {"coin": "AAA", "timeframe": "hourly", "created_at": 0},
    "trades": {
        "symbol": "AAAUSDT",
        "side": "buy",
        "mode": "testnet",
        "status": "filled",
        "created_at": 0,
    },
    "metric_scrapes": {"instance": "one"},
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def timestamp_at(offset_seconds: float) -> datetime:
    """Return the UTC timestamp ``offset_seconds`` after ``NOW``."""
    return datetime.fromtimestamp(NOW + offset_seconds, UTC)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Numeric values in timestamp columns are offsets in seconds from ``NOW``."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = []
        for row_id, overrides in enumerate(tables.get(name, []), start=1):
            row = {schema[0].name: row_id} | _DEFAULTS.get(name, {}) | overrides
            for field in schema:
                if pa.types.is_timestamp(field.type) and isinstance(
                    row.get(field.name), int | float
                ):
                    row[field.name] = timestamp_at(row[field.name])
            rows.append(row)
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_flat_candle(price, **overrides) -> dict:
    """Build a candle with open, high, low and close all set to ``price``."""
    return dict.fromkeys(PRICES, price) | overrides


def make_provider_page(candles) -> str:
    """Build one page of a provider's JSON response from (timestamp, price) pairs."""
    return json.dumps(
        {
            "Data": [
                {"TIMESTAMP": ts} | {name.upper(): price for name in PRICES}
                for ts, price in candles
            ]
        }
    )


def _arrow_to_dicts(table: pa.Table) -> list[dict]:
    map_columns = [field.name for field in table.schema if pa.types.is_map(field.type)]
    rows = table.to_pylist()
    for row in rows:
        for name, value in row.items():
            if isinstance(value, datetime):
                row[name] = (
                    value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
                )
            elif name in map_columns:
                row[name] = dict(sorted(value))
    return rows


def collect_rows(df: DataFrame) -> list[dict]:
    return _arrow_to_dicts(df.toArrow())


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    rows = collect_rows(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class RowMetrics(NamedTuple):
    """Input and shuffle write record counts, summed across tasks."""

    read: int
    shuffled: int


def measure_row_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> RowMetrics:
    """Run an action and sum the input and shuffle write record counts of its tasks."""
    tasks = collect_task_metrics(spark, action)
    return RowMetrics(
        sum(task["Input Metrics"]["Records Read"] for task in tasks),
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks),
    )


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run an action with a dedicated event log and return its per-task metrics."""
    sc = spark.sparkContext._jsc.sc()
    log_dir = Path(tempfile.mkdtemp(prefix="events-"))
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = get_java_class(spark, "org.apache.spark.scheduler.EventLoggingListener")(
        "events",
        sc.applicationAttemptId(),
        get_java_class(spark, "java.net.URI")(log_dir.as_uri()),
        conf,
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open() as log_file:
        return [
            event["Task Metrics"]
            for event in map(json.loads, log_file)
            if "Task Metrics" in event
        ]


def run_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return _arrow_to_dicts(connection.sql(sql).to_arrow_table())


def run_reference_sql(data_dir: str, query_name: str) -> list[dict]:
    """Run one of the library's reference ``.sql`` queries in DuckDB and return its rows."""
    return run_duckdb(data_dir, expected_sql(query_name))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles within a tolerance."""

    def sort_key(row: dict) -> tuple:
        exact_values = [
            repr(value) for value in row.values() if not isinstance(value, float | list)
        ]
        return exact_values, [
            f"{value:.6e}" for value in row.values() if isinstance(value, float)
        ]

    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row) and all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def read_csv_rows(directory: str | Path) -> list[dict]:
    """Read the rows of all CSV files under ``directory`` in path order, without Spark."""
    rows = []
    for path in sorted(Path(directory).rglob("*.csv")):
        if path.is_file():
            with path.open(newline="", encoding="utf-8") as csv_file:
                rows += csv.DictReader(csv_file)
    return rows
