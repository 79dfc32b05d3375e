"""Serve forecast requests using point-in-time data.

Requests are never joined to a series' full history. Forecast inputs are computed once per candle, and each request
is as-of joined to the latest candle at the time it was received. Closes and quotes are pruned to those the requests
need, so the cost of a small batch does not depend on the length of the history.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from wickline.domain import CONTEXT_SIZE, LOOKBACK, SERVED_SERIES_KEY, TIMEFRAMES
from wickline.functions import signals
from wickline.functions.text import add_suffix
from wickline.models.scoring import predict_many
from wickline.operators.asof import CANDLE_SLICE_SECONDS, asof_join
from wickline.operators.lookup import Lookup
from wickline.operators.scans import with_sliding_windows
from wickline.operators.series import array_tail, number_closes
from wickline.plans.forecasting.learned import (
    report_failures,
    load_latest_models,
    with_best_price,
    with_context_bounds,
)
from wickline.plans.forecasting.reach import get_lookback_closes
from wickline.plans.ledgers import open_ledger_table, append_new_entries
from wickline.plans.market.quote_book import QuoteBook
from wickline.plans.market.quotes import with_quote, with_fx_rate
from wickline.session import checkpoint, resolve_output_folder, run_concurrently
from wickline.sources.inputs import get_distinct_requests, load, load_closes_by_month

MAX_CHART_POINTS = 30


def get_forecast_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct forecast requests, with ``coin`` uppercased."""
    return get_distinct_requests(
        requests, ["predict"], "coin", "timeframe", *columns
    ).withColumn("coin", F.upper("coin"))


def validate_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    max_hourly_steps: int = 24,
    max_daily_steps: int = 30,
) -> DataFrame:
    """Check every forecast request for a supported coin, timeframe and number of steps."""
    requests = get_forecast_requests(load(spark, data_dir, "app_requests"), "steps")
    joined = requests.join(
        load(spark, data_dir, "coins").select("symbol"),
        F.col("coin") == F.col("symbol"),
        "left",
    )
    timeframe = F.col("timeframe")
    max_steps = F.when(timeframe == "hourly", max_hourly_steps).when(
        timeframe == "daily", max_daily_steps
    )
    reason = (
        F.when(F.col("symbol").isNull(), "unknown_coin")
        .when(max_steps.isNull(), "bad_timeframe")
        .when(
            F.col("steps").isNull() | ~F.col("steps").between(1, max_steps), "bad_steps"
        )
    )
    return joined.select(
        "request_id", "coin", "timeframe", "steps", reason.alias("reject_reason")
    )


def _number_lookback_closes(closes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the closes in the requests' lookback windows, numbered by ``position`` within each series."""
    lookback_closes = checkpoint(
        get_lookback_closes(closes, requests).select(
            *SERVED_SERIES_KEY, "ts", "id", "close"
        )
    )
    return number_closes(lookback_closes, SERVED_SERIES_KEY, ["ts", "id"]).select(
        *SERVED_SERIES_KEY, "ts", "close", "position"
    )


def _with_last_candle(
    requests: DataFrame,
    numbered_closes: DataFrame,
    agg_fn: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add a ``candle`` struct with the series' latest candle as of ``received_at``.

    The struct contains ``close``, ``position``, ``earlier`` (the lagged close used for momentum) and the trailing
    window aggregates defined by ``agg_fn``.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier": F.lag("close", signals.MOMENTUM_STEPS).over(window),
            **agg_fn(window),
        }

    candles = with_sliding_windows(
        numbered_closes,
        SERVED_SERIES_KEY,
        "position",
        build_window_columns,
        before=CONTEXT_SIZE - 1,
    )
    request_ts = F.unix_seconds("received_at")
    return asof_join(
        requests,
        candles,
        SERVED_SERIES_KEY,
        request_ts,
        "ts",
        "candle",
        slice_width=CANDLE_SLICE_SECONDS,
    )


def _with_earlier_closes(requests: DataFrame, numbered_closes: DataFrame) -> DataFrame:
    """Add ``closes``, an array of the closes preceding each request's ``candle`` in its context window.

    Each array is about 100 times the size of a candle, so only the arrays for requested candles are shuffled.
    """

    def collect_preceding_closes(window: WindowSpec) -> dict[str, Column]:
        return {
            "closes": F.collect_list("close").over(
                window.rowsBetween(1 - CONTEXT_SIZE, -1)
            )
        }

    join_keys = [*SERVED_SERIES_KEY, "position"]
    requests = checkpoint(requests.withColumn("position", F.col("candle.position")))
    flagged = numbered_closes.join(
        requests.select(*join_keys, F.lit(True).alias("is_asked")).distinct(),
        join_keys,
        "left",
    )
    windowed = with_sliding_windows(
        flagged,
        SERVED_SERIES_KEY,
        "position",
        collect_preceding_closes,
        before=CONTEXT_SIZE - 1,
    )
    contexts = checkpoint(windowed.filter("is_asked").select(*join_keys, "closes"))
    return Lookup(contexts, join_keys).join(requests, "request_id", "left")


def answer_requests(
    requests: DataFrame,
    closes: DataFrame,
    quote_book: QuoteBook,
    with_history: bool = False,
) -> DataFrame:
    """Add each request's ``status`` and, if it is ok, ``current_price``, ``predicted_price`` and ``confidence``.

    If ``with_history`` is set, also add ``history``: the latest 100 closes, the last replaced by the current price.
    """

    def compute_preceding_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - LOOKBACK, -1)
        return {
            "total": F.sum("close").over(frame),
            "variance": F.var_pop("close").over(frame),
        }

    quotes = checkpoint(quote_book.current_for(requests, "received_at"))
    rates = with_fx_rate(requests, quotes, "received_at").select(
        "request_id", "usd_inr"
    )
    prices = with_quote(
        requests, quotes, add_suffix("coin", "USDT"), "received_at"
    ).select("request_id", "quote.price")
    numbered_closes = _number_lookback_closes(closes, requests)
    enriched = (
        _with_last_candle(requests, numbered_closes, compute_preceding_stats)
        .join(prices, "request_id")
        .join(rates, "request_id")
    )
    if with_history:
        enriched = _with_earlier_closes(enriched, numbered_closes)

    # The live price replaces the last close, so use it to update the mean and variance of the preceding closes.
    n_preceding = LOOKBACK - 1
    live_price = F.col("price") * F.col("usd_inr")
    current_price = F.when(
        F.col("candle.position") >= LOOKBACK, F.coalesce(live_price, "candle.close")
    )
    delta = current_price - F.col("candle.total") / n_preceding
    variance = (
        (F.col("candle.variance") + delta * delta / LOOKBACK) * n_preceding / LOOKBACK
    )
    volatility = signals.volatility(
        F.sqrt(variance), (F.col("candle.total") + current_price) / LOOKBACK
    )
    history = F.when(
        current_price.isNotNull(), F.array_append("closes", current_price)
    ).alias("history")
    return enriched.select(
        *requests.columns,
        signals.context_status("candle.position").alias("status"),
        current_price.alias("current_price"),
        signals.momentum_forecast(current_price, "candle.earlier").alias(
            "predicted_price"
        ),
        F.when(current_price.isNotNull(), signals.confidence(volatility)).alias(
            "confidence"
        ),
        *([history] if with_history else []),
    )


def _load_pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = get_forecast_requests(
        load(spark, data_dir, "app_requests"), "user_id", "received_at"
    )
    return checkpoint(requests.fillna({"timeframe": "hourly", "user_id": "anonymous"}))


def _to_ledger_entries(forecasts: DataFrame) -> DataFrame:
    ledger_columns = [
        "request_id",
        "user_id",
        *SERVED_SERIES_KEY,
        "current_price",
        "predicted_price",
        "confidence",
    ]
    return forecasts.filter(F.col("status") == "ok").select(
        *ledger_columns, F.col("received_at").alias("created_at")
    )


def serve_pending_requests(
    closes: DataFrame, quote_book: QuoteBook, data_dir: str, out_dir: str
) -> DataFrame:
    """Compute momentum forecasts for the pending requests and append them idempotently to the prediction ledger."""
    spark = closes.sparkSession
    requests = _load_pending_requests(spark, data_dir)
    forecasts, ledger = run_concurrently(
        spark,
        lambda: checkpoint(answer_requests(requests, closes, quote_book)),
        lambda: open_ledger_table(spark, data_dir, out_dir, "predictions"),
    )
    append_new_entries(ledger, _to_ledger_entries(forecasts))
    return forecasts


def serve_forecast_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve every forecast request and append the results idempotently to the prediction ledger.

    If ``out_dir`` is set, a quote index is persisted there, so later runs read only the days that have requests.
    """
    closes = load_closes_by_month(spark, data_dir)
    quote_book = QuoteBook.open(spark, data_dir, out_dir)
    forecasts = serve_pending_requests(
        closes, quote_book, data_dir, resolve_output_folder(spark, out_dir)
    )
    return forecasts.select(
        "request_id",
        "user_id",
        *SERVED_SERIES_KEY,
        "status",
        "current_price",
        "predicted_price",
        "confidence",
    )


def answer_requests_with_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trained_dir: str | None = None,
) -> DataFrame:
    """Score each request with its series' saved model, live price and history, and record the result idempotently.

    Falls back to the momentum forecast if the model is missing or fails. Identical histories are scored only once.
    """
    closes = load_closes_by_month(spark, data_dir, unique=True)
    quote_book = QuoteBook.open(spark, data_dir, out_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    baselines = answer_requests(
        _load_pending_requests(spark, data_dir), closes, quote_book, with_history=True
    )
    baselines = checkpoint(
        baselines.withColumnRenamed("predicted_price", "momentum_price")
    )

    is_ok = F.col("status") == "ok"
    contexts = with_context_bounds(
        baselines.filter(is_ok).withColumn("closes", F.col("history"))
    )
    models = load_latest_models(
        contexts.select(*SERVED_SERIES_KEY), data_dir, out_dir, trained_dir
    )
    scored = predict_many(
        contexts, models.withColumnRenamed("symbol", "coin"), SERVED_SERIES_KEY
    )
    forecasts = with_best_price(report_failures(scored, SERVED_SERIES_KEY, out_dir))
    append_new_entries(
        open_ledger_table(spark, data_dir, out_dir, "predictions"),
        _to_ledger_entries(forecasts),
    )

    price_columns = ["current_price", "momentum_price", "predicted_price"]
    return forecasts.unionByName(
        baselines.filter(~is_ok), allowMissingColumns=True
    ).select(
        "request_id",
        "user_id",
        *SERVED_SERIES_KEY,
        "status",
        "method",
        "history",
        *price_columns,
        "confidence",
    )


def build_chart_points(requests: DataFrame, closes: DataFrame) -> DataFrame:
    """Return the last ``steps`` closes as of each request, labelled by position, with the forecast on the last."""

    def collect_recent_closes(window: WindowSpec) -> dict[str, Column]:
        return {
            "recent": F.collect_list("close").over(
                window.rowsBetween(1 - MAX_CHART_POINTS, 0)
            )
        }

    valid_requests = requests.filter(
        F.col("timeframe").isin(*TIMEFRAMES) & (F.col("steps") >= 1)
    )
    length = F.least("steps", F.lit(MAX_CHART_POINTS))
    points = (
        _with_last_candle(
            valid_requests,
            _number_lookback_closes(closes, valid_requests),
            collect_recent_closes,
        )
        .filter(F.col("candle.position") >= LOOKBACK)
        .withColumns(
            {
                "length": length,
                "forecast": signals.momentum_forecast("candle.close", "candle.earlier"),
            }
        )
        .select(
            "*",
            F.posexplode(array_tail("candle.recent", F.col("length"))).alias(
                "index", "close"
            ),
        )
    )
    position = F.col("index") + 1
    hour_label = F.concat(position, F.lit(" h"))
    day_label = F.concat(F.lit("Day "), position)
    cents = F.col("close") * 100 + 0.5
    # Spark's floor returns a 64-bit integer, so skip it for very large doubles, which are already integral.
    rounded_cents = F.when(F.abs(cents) < 2.0**53, F.floor(cents)).otherwise(cents)
    return points.select(
        "request_id",
        position.alias("position"),
        F.when(F.col("timeframe") == "hourly", hour_label)
        .otherwise(day_label)
        .alias("label"),
        (rounded_cents / 100).alias("actual"),
        F.when(position == F.col("length"), F.col("forecast")).alias("predicted"),
    )


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart points for every forecast request."""
    requests = get_forecast_requests(
        load(spark, data_dir, "app_requests"), "steps", "received_at"
    )
    return build_chart_points(requests, load_closes_by_month(spark, data_dir))
