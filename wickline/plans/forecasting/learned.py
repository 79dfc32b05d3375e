"""Forecasts from trained models.

Each job loads the models that an earlier training run saved to ``trained_dir``. If that is not set, it uses the models
under ``out_dir``, first training any required ones that are missing. Models that fail to load or produce implausible
output are reported in ``failed_models``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import LOOKBACK, SERIES_KEY, SERVED_SERIES_KEY
from wickline.functions.text import before_suffix
from wickline.functions.times import candle_seconds
from wickline.models.fitting import fit
from wickline.models.scoring import predict_many, predict_next
from wickline.models.settings import TrainingSettings
from wickline.models.store import ModelStore
from wickline.models.windows import Shards
from wickline.operators.lookup import Lookup
from wickline.operators.series import (
    array_tail,
    collect_latest_closes,
    number_closes,
    with_outlook,
)
from wickline.plans.forecasting.current import (
    FORECAST_COLUMNS,
    load_serving_contexts,
    with_live_price,
    with_trend,
)
from wickline.plans.training.archive_models import numbered_archive
from wickline.plans.training.runs import model_store
from wickline.session import checkpoint, resolve_output_folder
from wickline.sources.csv_files import write_report
from wickline.sources.inputs import load, load_archive_closes, load_responses
from wickline.sources.payloads import kline_closes

KLINE_CONTEXT_SIZE = 200


def load_latest_models(
    required_series: DataFrame,
    data_dir: str,
    out_dir: str,
    trained_dir: str | None = None,
) -> DataFrame:
    """Load the latest models. ``required_series`` holds the symbol and timeframe of each series that may need training."""
    spark = required_series.sparkSession
    store = model_store(spark, trained_dir or out_dir)
    if not trained_dir:
        missing = checkpoint(
            required_series.toDF(*SERIES_KEY)
            .distinct()
            .join(store.history(), list(SERIES_KEY), "left_anti")
        )
        closes = Lookup(missing, SERIES_KEY).join(
            load_archive_closes(spark, data_dir), "ts", "left_semi"
        )
        with Shards.cut(
            number_closes(closes, SERIES_KEY), SERIES_KEY, TrainingSettings()
        ) as shards:
            fit(shards, store)
    return store.newest_by_address()


def report_failures(scored: DataFrame, keys: Sequence[str], out_dir: str) -> DataFrame:
    """Report series whose model is corrupt or has diverged. Return the scored rows, checkpointed to avoid rescoring."""
    scored = checkpoint(scored)
    failed = scored.filter("has_model AND NOT is_sound")
    write_report(
        failed.groupBy(*keys).agg(F.count("*").alias("failed_forecasts")),
        f"{out_dir}/failed_models",
    )
    return scored


def with_best_price(scored: DataFrame) -> DataFrame:
    """Add ``predicted_price`` from the model, falling back to momentum, and the ``method`` used."""
    model_price = F.when(F.col("is_sound"), F.get("predicted", 0))
    method = F.when(model_price.isNull(), "momentum").otherwise("model")
    return scored.withColumns(
        {"method": method, "predicted_price": F.coalesce(model_price, "momentum_price")}
    )


def with_context_bounds(contexts: DataFrame) -> DataFrame:
    """Add each context's own min and max as scaling bounds, so that prices outside the training range stay usable."""
    return contexts.withColumns(
        {"lo": F.array_min("closes"), "hi": F.array_max("closes")}
    )


def forecast_with_fallback(
    contexts: DataFrame, models: DataFrame, saved_bounds: bool = False
) -> DataFrame:
    """Return each served series' forecast metrics, with ``predicted_price`` from its model or the momentum fallback."""
    models = models.withColumnRenamed("symbol", "coin")
    model_inputs = with_context_bounds(with_outlook(contexts.drop("points")))
    if saved_bounds:
        scalers = models.select(*SERVED_SERIES_KEY, F.struct("lo", "hi").alias("saved"))
        bounds = {name: F.coalesce(f"saved.{name}", name) for name in ("lo", "hi")}
        model_inputs = (
            model_inputs.join(scalers, list(SERVED_SERIES_KEY), "left")
            .withColumns(bounds)
            .drop("saved")
        )
    return with_best_price(predict_next(model_inputs, models, SERVED_SERIES_KEY))


def forecast_contexts(
    contexts: DataFrame,
    data_dir: str,
    out_dir: str | None,
    trained_dir: str | None,
    saved_bounds: bool = False,
) -> DataFrame:
    """Run :func:`forecast_with_fallback` with the saved models and report any model failures."""
    out_dir = resolve_output_folder(contexts.sparkSession, out_dir)
    contexts = checkpoint(contexts.filter(F.size("closes") >= LOOKBACK))
    models = load_latest_models(
        contexts.select(*SERVED_SERIES_KEY), data_dir, out_dir, trained_dir
    )
    return report_failures(
        forecast_with_fallback(contexts, models, saved_bounds),
        SERVED_SERIES_KEY,
        out_dir,
    )


def forecast_with_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained_dir: str | None = None,
    saved_bounds: bool = False,
) -> DataFrame:
    """Forecast every served series with its trained model, falling back to momentum where there is none.

    If ``saved_bounds`` is set, closes are scaled with the training bounds instead of their own min and max.
    """
    forecasts = forecast_contexts(
        load_serving_contexts(spark, data_dir),
        data_dir,
        out_dir,
        trained_dir,
        saved_bounds,
    )
    return forecasts.select(
        *SERVED_SERIES_KEY,
        "method",
        "lo",
        "hi",
        "current_price",
        "momentum_price",
        "predicted_price",
    )


def live_model_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained_dir: str | None = None,
) -> DataFrame:
    """Return the full forecast for every series: live price, model or momentum prediction, confidence and trend."""
    contexts = with_live_price(
        load_serving_contexts(spark, data_dir), load(spark, data_dir, "quotes")
    )
    forecasts = forecast_contexts(contexts, data_dir, out_dir, trained_dir)
    return with_trend(forecasts).select(*SERVED_SERIES_KEY, "method", *FORECAST_COLUMNS)


def kline_model_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained_dir: str | None = None,
) -> DataFrame:
    """Forecast the next price directly from each of the exchange's kline (candle) responses.

    Responses with no model or too few closes are written to ``skipped_klines``. A diverged model is reported, but its
    prediction is returned unchanged.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    responses = load_responses(spark, data_dir, "klines").withColumn(
        "symbol", before_suffix("subject", "USDT")
    )
    models = load_latest_models(
        responses.select(*SERIES_KEY), data_dir, out_dir, trained_dir
    )
    latest_closes = array_tail("closes", KLINE_CONTEXT_SIZE).alias("closes")
    parsed = (
        kline_closes(responses)
        .select("response_id", *SERIES_KEY, latest_closes)
        .withColumn("n_context", F.size("closes"))
    )
    contexts = checkpoint(
        with_context_bounds(parsed).join(
            models.select(*SERIES_KEY, "version"), list(SERIES_KEY), "left"
        )
    )

    skip_reason = F.when(F.col("version").isNull(), "no_model").when(
        F.col("n_context") < LOOKBACK, "too_few_closes"
    )
    skipped = contexts.select(
        "response_id", *SERIES_KEY, skip_reason.alias("reason")
    ).dropna(subset="reason")
    write_report(skipped, f"{out_dir}/skipped_klines")

    valid_contexts = contexts.filter(skip_reason.isNull()).withColumn(
        "last_price", F.element_at("closes", -1)
    )
    return report_failures(
        predict_many(valid_contexts, models, SERIES_KEY), SERIES_KEY, out_dir
    ).select(
        "response_id",
        *SERIES_KEY,
        "n_context",
        "lo",
        "hi",
        "last_price",
        F.get("predicted", 0).alias("predicted_price"),
    )


def multi_horizon_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hours: int = 24,
    days: int = 30,
) -> DataFrame:
    """Train multi-step models and forecast the next ``hours`` or ``days`` of every archived series.

    A diverged model is reported, but its predictions are returned unchanged.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    store = ModelStore(spark, f"{out_dir}/multi_horizon_models")
    horizon = F.when(F.col("timeframe") == "hourly", hours).otherwise(days)
    numbered = numbered_archive(spark, data_dir).withColumn("horizon", horizon)
    with Shards.cut(numbered, SERIES_KEY, TrainingSettings()) as shards:
        fit(shards, store)

    trained_series = (
        shards.series()
        .filter(F.col("skip_reason").isNull())
        .select(*SERIES_KEY, "lo", "hi")
    )
    latest_closes = collect_latest_closes(
        load_archive_closes(spark, data_dir), SERIES_KEY, size=LOOKBACK
    ).join(trained_series, list(SERIES_KEY))
    contexts = latest_closes.withColumns(
        {"last_ts": F.array_max("points.ts"), "last_close": F.element_at("closes", -1)}
    )
    scored = report_failures(
        predict_next(contexts.drop("points"), store.newest_by_address(), SERIES_KEY),
        SERIES_KEY,
        out_dir,
    )
    steps = scored.withColumn("step", F.explode(F.sequence(F.lit(1), horizon)))
    target_ts = F.try_add("last_ts", F.col("step") * candle_seconds("timeframe")).alias(
        "target_ts"
    )
    price = F.get("predicted", F.col("step") - 1).alias("predicted_price")
    return steps.select(*SERIES_KEY, "step", target_ts, "last_close", "lo", "hi", price)
