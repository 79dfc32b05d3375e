"""Momentum forecast baseline, evaluated on the same splits as the trained models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from wickline.domain import SERIES_KEY
from wickline.functions import signals
from wickline.models.scoring import split_errors
from wickline.models.settings import TrainingSettings
from wickline.models.windows import assign_split, with_split_plan
from wickline.operators.scans import with_sliding_windows
from wickline.plans.training.archive_models import numbered_archive
from wickline.plans.training.runs import (
    ERRORS,
    metrics_table,
    new_run_id,
    train_and_record,
)
from wickline.session import resolve_output_folder


def compute_momentum_errors(
    numbered_closes: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Compute the momentum baseline's validation and test errors for each series long enough to train on."""
    lookback = signals.MOMENTUM_STEPS + 1

    def forecast(window: WindowSpec) -> dict[str, Column]:
        return {
            "y_pred": signals.momentum_forecast(
                F.lag("y_true").over(window), F.lag("y_true", lookback).over(window)
            )
        }

    window_no = F.col("position") - settings.window
    holdout = with_split_plan(numbered_closes, settings).filter(
        window_no > F.col("n_train") - lookback
    )
    targets = holdout.select(
        *SERIES_KEY,
        "position",
        assign_split(window_no).alias("split"),
        F.col("close").alias("y_true"),
    )
    return split_errors(
        with_sliding_windows(
            targets, SERIES_KEY, "position", forecast, before=lookback
        ),
        SERIES_KEY,
    )


def momentum_run_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Upsert the baseline's errors as one wide metrics row per series. Rerunning a ``run_id`` adds no rows."""
    settings = TrainingSettings()
    run_metadata = {
        "run_id": run_id or new_run_id(),
        "method": "momentum",
        "window_size": settings.window,
        "horizon": 1,
    }
    errors = compute_momentum_errors(numbered_archive(spark, data_dir), settings)
    metrics = metrics_table(spark, resolve_output_folder(spark, out_dir))
    upserted = metrics.upsert(
        errors.withColumns({name: F.lit(value) for name, value in run_metadata.items()})
    )
    return upserted.select(*SERIES_KEY, "window_size", "horizon", *ERRORS)


def model_vs_momentum(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model per series and compare its RMSE with the momentum baseline's on the same test split."""
    closes = numbered_archive(spark, data_dir)
    settings = TrainingSettings()
    results = train_and_record(
        closes, resolve_output_folder(spark, out_dir), settings
    ).results
    model = results.select(
        *SERIES_KEY, "n_test", F.col("test_rmse").alias("model_rmse")
    )
    momentum = compute_momentum_errors(closes, settings).select(
        *SERIES_KEY, F.col("test_rmse").alias("momentum_rmse")
    )
    better = (
        F.when(F.col("model_rmse") < F.col("momentum_rmse"), "model")
        .otherwise("momentum")
        .alias("better")
    )
    return model.join(momentum, list(SERIES_KEY)).select(
        *SERIES_KEY, "n_test", "momentum_rmse", "model_rmse", better
    )
