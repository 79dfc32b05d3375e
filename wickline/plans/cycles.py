"""Recurring pipelines in which an upstream job updates stored data and a downstream job consumes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import DEFAULT_AS_OF, SERIES_KEY, SERVED_SERIES_KEY
from wickline.functions.numbers import finite, sum_or_zero
from wickline.functions.signals import context_status
from wickline.functions.text import before_suffix
from wickline.models.settings import TrainingSettings
from wickline.operators.ranking import keep_last, top_n
from wickline.operators.series import number_closes
from wickline.plans.accounts.profiles import user_stats
from wickline.plans.candles import cleaning, serving
from wickline.plans.candles.archive import archive_live_candles
from wickline.plans.forecasting.current import (
    load_serving_contexts,
    with_live_price,
    with_trend,
)
from wickline.plans.forecasting.learned import forecast_contexts
from wickline.plans.forecasting.requests import serve_pending_requests
from wickline.plans.market.quote_book import QuoteBook
from wickline.plans.monitoring import drift, features, quality
from wickline.plans.trading.limits import execute_exchange_orders
from wickline.plans.training.runs import train_and_record
from wickline.session import checkpoint, resolve_output_folder, run_concurrently
from wickline.sources import maintained
from wickline.sources.csv_files import publish_report
from wickline.sources.inputs import (
    StatefulDataDir,
    load,
    load_closes_by_month,
    load_layer,
    load_responses,
    load_served_closes,
    filter_valid_closes,
)


def sync_and_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Sync the serving table, then forecast every series from the stored candles, live prices and saved models."""
    out_dir = resolve_output_folder(spark, out_dir)
    keys = list(SERVED_SERIES_KEY)
    table = serving.serving_table(spark, data_dir, out_dir)
    coins = load(spark, data_dir, "coins")
    written = serving.sync(table, load_responses(spark, data_dir, "sync"), coins, as_of)
    sync_report = publish_report(
        serving.sync_report(written, coins), f"{out_dir}/sync_report"
    )

    stateful_dir = StatefulDataDir(data_dir, out_dir)
    contexts = with_live_price(
        load_serving_contexts(spark, stateful_dir), load(spark, data_dir, "quotes")
    )
    forecasts = with_trend(forecast_contexts(contexts, data_dir, out_dir, trained_dir))
    close_stats = (
        load_served_closes(spark, stateful_dir)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_closes"),
            F.max("ts").alias("last_ts"),
            F.max_by("close", "ts").alias("last_close"),
        )
    )
    series = (
        sync_report.withColumnRenamed("symbol", "coin")
        .join(table.read().select(*keys).distinct(), keys, "full")
        .join(close_stats, keys, "left")
        .fillna({"synced_rows": 0, "n_closes": 0})
    )
    forecast_cols = [
        "live",
        "method",
        "current_price",
        "momentum_price",
        "predicted_price",
        "confidence",
        "trend",
    ]
    return series.withColumn("status", context_status("n_closes")).join(
        forecasts.select(*keys, *forecast_cols), keys, "left"
    )


def archive_and_retrain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 3
) -> DataFrame:
    """Merge the live candles into the archive, then continue training each series' model on the updated archive."""
    out_dir = resolve_output_folder(spark, out_dir)
    keys = list(SERIES_KEY)
    archive = archive_live_candles(spark, data_dir, out_dir)
    series = checkpoint(archive.select(*keys, "added").distinct())
    closes = keep_last(
        filter_valid_closes(archive).select(*keys, "ts", "seq", "close", "source"),
        [*keys, "ts"],
        "seq",
    )
    numbered = number_closes(closes.select(*keys, "ts", "close"), keys)
    run = train_and_record(
        numbered,
        out_dir,
        TrainingSettings(epochs=epochs),
        expected=series.select(*keys),
    )

    counts = closes.groupBy(*keys).agg(
        F.count("*").alias("n_closes"),
        F.count_if(F.col("source") == "live").alias("live_closes"),
        F.max("ts").alias("ts"),
    )
    training_cols = ["lo", "hi", "n_test", "test_rmse"]
    is_trained = F.col("n_test").isNotNull()
    return (
        series.join(counts, keys, "left")
        .join(run.results.select(*keys, *training_cols), keys, "left")
        .fillna({"n_closes": 0, "live_closes": 0})
        .withColumns(
            {"trained": is_trained, "last_ts": F.when(is_trained, F.col("ts"))}
        )
        .select(
            *keys,
            "added",
            "n_closes",
            "live_closes",
            "trained",
            "last_ts",
            *training_cols,
        )
    )


def _collect_latest_values(ledger: DataFrame, col_name: str, limit: int) -> DataFrame:
    """Collect a column's values from each user's latest entries. On timestamp ties, entries with a request ID rank first."""
    newest_first = [F.desc("created_at"), F.desc_nulls_last("request_id"), F.desc("id")]
    entries = top_n(
        ledger.select("user_id", col_name, "created_at", "request_id", "id"),
        ["user_id"],
        newest_first,
        limit,
    )
    values = F.sort_array(F.collect_list(F.struct("position", col_name)))[col_name]
    return entries.groupBy("user_id").agg(values.alias(f"recent_{col_name}s"))


def book_and_report_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recent_forecasts: int = 10,
    recent_trades: int = 25,
) -> DataFrame:
    """Record pending forecasts and exchange orders, then return each user's totals and recent history from the ledgers."""
    out_dir = resolve_output_folder(spark, out_dir)
    # Refresh the quote index up front: both jobs use it, and it does not support concurrent writers.
    quote_book = QuoteBook.open(spark, data_dir, out_dir)
    run_concurrently(
        spark,
        lambda: serve_pending_requests(
            load_closes_by_month(spark, data_dir, unique=True),
            quote_book,
            data_dir,
            out_dir,
        ),
        lambda: execute_exchange_orders(spark, data_dir, out_dir),
    )

    forecasts, trades = (
        maintained.get_ledger_table(spark, out_dir, name).read()
        for name in ("predictions", "trades")
    )
    forecast_stats = forecasts.groupBy("user_id").agg(
        F.count("request_id").alias("new_predictions")
    )
    trade_stats = (
        trades.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.count("request_id").alias("new_trades"),
            F.count("*").alias("total_trades"),
            sum_or_zero(finite("notional_value")).alias("traded_value"),
        )
    )
    users = user_stats(spark, StatefulDataDir(data_dir, out_dir)).join(
        trade_stats, "user_id", "full"
    )
    histories = _collect_latest_values(
        forecasts, "coin", recent_forecasts
    ), _collect_latest_values(trades, "symbol", recent_trades)
    for user_agg in (forecast_stats, *histories):
        users = users.join(user_agg, "user_id", "left")
    filled_arrays = {
        name: F.coalesce(name, F.array()) for name in ("recent_coins", "recent_symbols")
    }
    forecast_cols = [
        "new_predictions",
        "total_predictions",
        "avg_confidence",
        "recent_coins",
    ]
    trade_cols = ["new_trades", "total_trades", "traded_value", "recent_symbols"]
    return (
        users.fillna(0)
        .withColumns(filled_arrays)
        .select("user_id", *forecast_cols, *trade_cols)
    )


def clean_and_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the clean layer, then validate its files, test them for drift, and build features from them.

    A series with no rows left after cleaning fails validation. A validation failure does not block the other steps.
    """
    out_dir, keys = resolve_output_folder(spark, out_dir), list(SERIES_KEY)
    cleaning.refresh_clean_layer(spark, data_dir, out_dir)

    def validate() -> DataFrame:
        series = cleaning.cleaned_series(
            load(spark, data_dir, "raw_candles"), load(spark, data_dir, "coins")
        )
        expected = series.withColumn("path", cleaning.clean_path())
        results = quality.validate_clean_layer(spark, out_dir).join(
            expected, "path", "full"
        )
        return publish_report(
            results.fillna({"row_count": 0, "success": False}),
            f"{out_dir}/quality_report",
        )

    def detect_drift() -> DataFrame:
        drift_results = drift.compute_exact_drift(
            cleaning.read_clean(spark, out_dir), load_layer(spark, data_dir, "live")
        )
        return drift.summarize(publish_report(drift_results, f"{out_dir}/drift_report"))

    def build_features() -> DataFrame:
        online_features = features.materialize_features(
            spark, data_dir, out_dir, clean_dir=out_dir
        )
        row_counts = (
            features.read_history(spark, out_dir)
            .groupBy("instrument")
            .agg(F.count("*").alias("feature_rows"))
        )
        return row_counts.join(online_features, "instrument").select(
            before_suffix("instrument", "-USD").alias("symbol"),
            F.lit("hourly").alias("timeframe"),
            "feature_rows",
            F.col("date_utc").alias("feature_time"),
            F.col("close").alias("feature_close"),
        )

    validation_results, drift_summary, feature_summary = run_concurrently(
        spark, validate, detect_drift, build_features
    )
    report = (
        validation_results.dropna(subset="symbol")
        .join(drift_summary, keys, "left")
        .join(feature_summary, keys, "left")
    )
    return report.fillna({"feature_rows": 0}).select(
        *keys,
        "row_count",
        "success",
        "drifted_columns",
        "max_statistic",
        "retrain",
        *feature_summary.drop(*keys).columns,
    )
