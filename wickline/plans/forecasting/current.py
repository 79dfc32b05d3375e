"""Next-price forecasts for every series in the serving table, as of its latest candle."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import CONTEXT_SIZE, DEFAULT_AS_OF, LOOKBACK, SERVED_SERIES_KEY
from wickline.functions import signals
from wickline.functions.text import before_suffix, add_suffix
from wickline.operators.series import collect_latest_closes, with_outlook
from wickline.plans.forecasting.reach import get_latest_closes
from wickline.plans.market.quotes import live_quotes, get_latest_quotes, latest_fx_rate
from wickline.plans.registry import get_registered_series, select_coins
from wickline.session import run_concurrently
from wickline.sources.inputs import load, load_closes_by_month, load_served_closes

NOISE_FRACTION = 0.1

FORECAST_COLUMNS = (
    "live",
    "current_price",
    "predicted_price",
    "volatility",
    "confidence",
    "change_pct",
    "trend",
)


def load_serving_contexts(
    spark: SparkSession, data_dir: str, size: int = CONTEXT_SIZE
) -> DataFrame:
    """Load the latest finite ``closes`` for every series in the serving table."""
    return collect_latest_closes(
        load_served_closes(spark, data_dir), SERVED_SERIES_KEY, ["ts", "id"], size
    )


def contexts_of(
    series: DataFrame,
    data_dir: str,
    as_of: int = DEFAULT_AS_OF,
    size: int = CONTEXT_SIZE,
) -> DataFrame:
    """Like :func:`load_serving_contexts`, but for the given ``coin`` and ``timeframe`` rows, scanning back from ``as_of``."""
    closes = get_latest_closes(
        load_closes_by_month(series.sparkSession, data_dir), series, as_of, size
    )
    return collect_latest_closes(closes, SERVED_SERIES_KEY, ["ts", "id"], size)


def _load_selected_series(
    spark: SparkSession, data_dir: str, coins: str | None
) -> DataFrame:
    registry = load(spark, data_dir, "coins")
    return select_coins(
        get_registered_series(registry), registry, coins
    ).withColumnRenamed("symbol", "coin")


def forecast_context(
    spark: SparkSession,
    data_dir: str,
    coins: str | None = None,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the last 100 closes of each registered series and whether there are enough to forecast.

    ``coins`` optionally restricts the result to a comma-separated list of coins.
    """
    series = _load_selected_series(spark, data_dir, coins)
    closes = F.coalesce("closes", F.array())
    return series.join(
        contexts_of(series, data_dir, as_of), list(SERVED_SERIES_KEY), "left"
    ).select(
        *SERVED_SERIES_KEY,
        signals.context_status(F.size(closes)).alias("status"),
        F.size(closes).alias("n_closes"),
        F.array_min("points.ts").alias("first_ts"),
        F.array_max("points.ts").alias("last_ts"),
        closes.alias("closes"),
    )


def with_live_price(contexts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Replace each context's last close with the coin's latest quote in INR; ``live`` flags whether a quote exists."""
    prices = get_latest_quotes(quotes.filter(F.col("pair").endswith("USDT")))
    joined = contexts.join(
        prices.select(before_suffix("pair", "USDT").alias("coin"), "price"),
        "coin",
        "left",
    )
    latest_price = F.coalesce(
        F.col("price") * latest_fx_rate(quotes), F.element_at("closes", -1)
    )
    closes = F.array_append(F.slice("closes", 1, F.size("closes") - 1), latest_price)
    return joined.withColumns(
        {"live": F.col("price").isNotNull(), "closes": closes}
    ).drop("price")


def with_trend(forecasts: DataFrame) -> DataFrame:
    """Add ``change_pct`` from ``current_price`` to ``predicted_price``, and ``trend`` (neutral if the current price is 0)."""
    change = F.try_divide(
        100 * (F.col("predicted_price") - F.col("current_price")), "current_price"
    )
    return forecasts.withColumns(
        {
            "change_pct": change,
            "trend": F.coalesce(signals.trend(change), F.lit("neutral")),
        }
    )


def forecast_all_series(
    spark: SparkSession,
    data_dir: str,
    noise_seed: int | None = None,
    coins: str | None = None,
    as_of: int = DEFAULT_AS_OF,
) -> DataFrame:
    """Forecast every series' next price from its momentum and the live price, with a confidence score and a trend.

    If ``noise_seed`` is set, each forecast gets Gaussian noise scaled to 10% of the standard deviation of its closes.
    ``coins`` is a comma-separated list of registered coins, or ``all``, and limits the read to their latest closes and
    quotes. Omitting it triggers a full table scan, which is the only way to discover unregistered coins.
    """
    quotes = load(spark, data_dir, "quotes")
    if coins is None:
        contexts = load_serving_contexts(spark, data_dir, LOOKBACK)
    else:
        series = _load_selected_series(spark, data_dir, coins)
        contexts, quotes = run_concurrently(
            spark,
            partial(contexts_of, series, data_dir, as_of, LOOKBACK),
            partial(
                live_quotes, quotes, series.select(add_suffix("coin", "USDT")), as_of
            ),
        )
    contexts = with_live_price(contexts, quotes)
    predicted = F.col("momentum_price")
    if noise_seed is not None:
        noise = signals.seeded_normal(
            noise_seed, *SERVED_SERIES_KEY, F.array_max("points.ts")
        )
        predicted += NOISE_FRACTION * F.col("deviation") * noise
    forecasts = with_trend(
        with_outlook(contexts).withColumn("predicted_price", predicted)
    )
    return forecasts.select(*SERVED_SERIES_KEY, *FORECAST_COLUMNS)
