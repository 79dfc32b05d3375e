"""Ad-hoc SQL over the serving tables."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wickline.plans.access import SERVING_TABLES
from wickline.sources.inputs import load

# This setting is session-wide, so a lock serializes query analysis while it is disabled.
_SQL_ON_FILES_KEY = "spark.sql.runSQLOnFiles"
_ANALYSIS_LOCK = threading.Lock()

COIN_ACTIVITY_QUERY = """
WITH candles AS (
    SELECT coin, count(*) AS candles FROM ohlcv WHERE timeframe = :timeframe GROUP BY coin
), forecasts_by_user AS (
    SELECT coin, user_id, count(*) AS forecasts FROM predictions WHERE timeframe = :timeframe GROUP BY coin, user_id
), forecasts AS (
    SELECT coin, sum(forecasts) AS forecasts, count(app_users.id) AS forecasters
    FROM forecasts_by_user LEFT JOIN app_users ON user_id = app_users.id
    GROUP BY coin
), traded AS (
    SELECT symbol, count(*) AS trade_count FROM trades GROUP BY symbol
)
SELECT coin, candles, coalesce(forecasts, 0) AS forecasts, coalesce(forecasters, 0) AS forecasters,
       coalesce(trade_count, 0) AS trade_count
FROM candles LEFT JOIN forecasts USING (coin) LEFT JOIN traded ON symbol = coin || 'USDT'
"""


def run_query(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    query: str,
    parameters: Mapping[str, object],
) -> DataFrame:
    """Run a read-only query over the named tables, binding its ``:name`` placeholders to ``parameters``.

    The query is wrapped in a subquery, so DDL and DML statements fail to parse. Table names are scoped to this query
    and do not affect the session's existing views. Direct SQL on files is disabled, so the query cannot use file paths
    to bypass column restrictions.
    """
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in tables}
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {view})" for name, view in views.items()
    )
    statement = f"WITH {ctes} SELECT * FROM (\n{query.rstrip().removesuffix(';')}\n)"
    with _ANALYSIS_LOCK:
        original_setting = spark.conf.get(_SQL_ON_FILES_KEY)
        try:
            spark.conf.set(_SQL_ON_FILES_KEY, "false")
            for name, view in views.items():
                tables[name].createTempView(view)
            return spark.sql(statement, args=dict(parameters))
        finally:
            spark.conf.set(_SQL_ON_FILES_KEY, original_setting)
            for view in views.values():
                spark.catalog.dropTempView(view)


def sql_views(
    spark: SparkSession,
    data_dir: str,
    query: str = COIN_ACTIVITY_QUERY,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL over ``ohlcv``, ``app_users`` (without password hashes), ``predictions`` and ``trades``.

    The default query counts each coin's candles, forecasts, forecasters and trades for the daily timeframe.
    """
    tables = {
        name: load(spark, data_dir, name).drop("password_hash")
        for name in SERVING_TABLES
    }
    return run_query(
        spark,
        tables,
        query,
        {"timeframe": "daily"} if parameters is None else parameters,
    )
