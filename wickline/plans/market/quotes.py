"""Quote validation and point-in-time price lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import DAY, FALLBACK_USD_INR, HOUR
from wickline.functions.numbers import floor_to_multiple, is_finite
from wickline.operators.asof import asof_join
from wickline.operators.recency import get_latest_n_per_key
from wickline.sources.inputs import load

FX_PAIR = "USDINR"
TESTNET = "testnet"


def is_valid_quote() -> Column:
    """Return a predicate that is true for quotes with a finite, positive price."""
    return is_finite("price") & (F.col("price") > 0)


def filter_market_quotes(quotes: DataFrame) -> DataFrame:
    """Return the valid quotes, excluding testnet."""
    return quotes.filter(is_valid_quote() & (F.col("provider") != TESTNET))


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest market quote for each ``pair``. Also supports streaming DataFrames."""
    latest = F.max(F.struct("quoted_at", "quote_id", "provider", "price")).alias(
        "newest"
    )
    return (
        filter_market_quotes(quotes)
        .groupBy("pair")
        .agg(latest)
        .select("pair", "newest.*")
    )


def live_quotes(quotes: DataFrame, pairs: DataFrame, as_of: int) -> DataFrame:
    """Return the latest market quote for the FX pair and for each pair in the single-column ``pairs``.

    The scan starts an hour before ``as_of``. For pairs with no match, it widens to a day and then to the full history.
    """
    hour_ago, day_ago = (F.timestamp_seconds(F.lit(as_of - age)) for age in (HOUR, DAY))
    quoted_at = F.col("quoted_at")
    time_filters = [
        quoted_at >= hour_ago,
        (quoted_at < hour_ago) & (quoted_at >= day_ago),
        quoted_at < day_ago,
    ]
    lookup_pairs = pairs.toDF("pair").union(
        pairs.sparkSession.range(1).select(F.lit(FX_PAIR))
    )
    return get_latest_n_per_key(
        filter_market_quotes(quotes).drop("volume"),
        lookup_pairs,
        ["quoted_at", "quote_id"],
        1,
        time_filters,
    )


def latest_fx_rate(quotes: DataFrame) -> Column:
    """Return the latest USD/INR rate as a scalar subquery, defaulting to the fallback rate."""
    latest_rate = F.max_by("price", F.struct("quoted_at", "quote_id"))
    rates = filter_market_quotes(quotes).filter(F.col("pair") == FX_PAIR)
    return rates.agg(F.coalesce(latest_rate, F.lit(FALLBACK_USD_INR))).scalar()


def with_quote(
    df: DataFrame,
    quotes: DataFrame,
    pair: Column,
    time_col: str,
    on_testnet: Column | None = None,
) -> DataFrame:
    """Add ``quote``, the pair's latest valid quote as of ``time_col``: ``quoted_at``, ``quote_id`` and ``price``.

    Rows where ``on_testnet`` is true match only testnet quotes; other rows never match them.
    """
    valid_quotes = (
        filter_market_quotes(quotes)
        if on_testnet is None
        else quotes.filter(is_valid_quote())
    )
    keyed_quotes = valid_quotes.select(
        F.col("pair").alias("_pair"),
        (F.col("provider") == TESTNET).alias("_testnet"),
        "quoted_at",
        "quote_id",
        "price",
    )
    join_keys = {
        "_pair": pair,
        "_testnet": F.lit(False) if on_testnet is None else on_testnet,
    }
    return asof_join(
        df.withColumns(join_keys),
        keyed_quotes,
        list(join_keys),
        time_col,
        "quoted_at",
        "quote",
        "quote_id",
    ).drop(*join_keys)


def with_fx_rate(df: DataFrame, quotes: DataFrame, time_col: str) -> DataFrame:
    """Add the FX rate ``usd_inr`` as of ``time_col`` and its timestamp ``rate_at`` (null for the fallback rate)."""
    joined = with_quote(
        df, quotes.filter(F.col("pair") == FX_PAIR), F.lit(FX_PAIR), time_col
    )
    rate_columns = {
        "rate_at": F.col("quote.quoted_at"),
        "usd_inr": F.coalesce("quote.price", F.lit(FALLBACK_USD_INR)),
    }
    return joined.withColumns(rate_columns).drop("quote")


def fx_convert_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every USDT quote to INR using the exchange rate as of its timestamp."""
    quotes = load(spark, data_dir, "quotes")
    usdt_quotes = (
        quotes.filter(is_valid_quote() & F.col("pair").endswith("USDT"))
        .drop("provider")
        .distinct()
    )
    price_inr = (F.col("price") * F.col("usd_inr")).alias("price_inr")
    return with_fx_rate(usdt_quotes, quotes, "quoted_at").select(
        "quote_id", "pair", "quoted_at", "rate_at", "usd_inr", price_inr, "volume"
    )


def quote_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each pair's price per minute from the highest-priority provider with a valid quote.

    Providers are prioritized by name in ascending order. Testnet quotes are grouped under a separate ``mode``.
    """
    quotes = load(spark, data_dir, "quotes").drop("volume").distinct()
    minute_start = F.timestamp_seconds(
        floor_to_multiple(F.unix_seconds("quoted_at"), 60)
    ).alias("minute_start")
    per_provider = quotes.groupBy("pair", "provider", minute_start).agg(
        F.count("*").alias("attempts"),
        F.max_by(
            "price", F.when(is_valid_quote(), F.struct("quoted_at", "quote_id"))
        ).alias("price"),
    )
    mode = F.when(F.col("provider") == TESTNET, TESTNET).otherwise("live").alias("mode")
    preferred_quote = F.min(
        F.when(F.col("price").isNotNull(), F.struct("provider", "price"))
    ).alias("chosen")
    per_minute = per_provider.groupBy("pair", mode, "minute_start").agg(
        F.sum("attempts").alias("attempts"), preferred_quote
    )
    return per_minute.select("pair", "mode", "minute_start", "attempts", "chosen.*")
