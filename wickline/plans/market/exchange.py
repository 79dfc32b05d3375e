"""Parse exchange responses (candles, account balances and tickers) and build price snapshots from the tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import KLINE_USD_INR, PRICES
from wickline.functions.text import add_suffix
from wickline.operators.ranking import keep_first
from wickline.plans.market.quotes import with_fx_rate
from wickline.sources.inputs import load, load_responses
from wickline.sources.payloads import held_assets, kline_candles, ticker_snapshots


def decode_klines(
    spark: SparkSession, data_dir: str, usd_inr: float = KLINE_USD_INR
) -> DataFrame:
    """Decode the exchange's positional kline arrays into candles priced in INR."""
    return kline_candles(load_responses(spark, data_dir, "klines"), usd_inr).select(
        "response_id",
        "position",
        F.col("subject").alias("pair"),
        "timeframe",
        "open_time",
        *PRICES,
        "volume",
    )


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every account snapshot into one row per held asset."""
    return held_assets(load_responses(spark, data_dir, "account")).select(
        "response_id",
        "position",
        F.col("subject").alias("user_id"),
        "fetched_at",
        "asset",
        "free",
        "locked",
    )


def _get_renamed_pairs(coins: DataFrame) -> DataFrame:
    return coins.select(
        "symbol", add_suffix("exchange_symbol", "USDT").alias("pair")
    ).dropna()


def uniform_tickers(responses: DataFrame, coins: DataFrame) -> DataFrame:
    """Return one row per valid ticker, plus an alias row under the old symbol if the provider renamed the coin."""
    tickers = ticker_snapshots(responses).select(
        "response_id", "provider", "nested", F.inline("tickers")
    )
    renamed = (
        tickers.filter("nested")
        .join(_get_renamed_pairs(coins), "pair")
        .withColumn("pair", add_suffix("symbol", "USDT"))
    )
    aliases = keep_first(renamed.drop("symbol"), ["response_id", "pair"], "position")
    combined = tickers.withColumn("renamed", F.lit(False)).unionByName(
        aliases.withColumn("renamed", F.lit(True))
    )
    return combined.select(
        "response_id", "position", "pair", "renamed", "provider", "price"
    )


def normalize_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize both providers' ticker formats to a common schema of pair and price."""
    return uniform_tickers(
        load_responses(spark, data_dir, "tickers"), load(spark, data_dir, "coins")
    )


def build_price_snapshots(
    responses: DataFrame, coins: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return the USDT and INR prices of the registered coins for each refresh.

    Each refresh uses the full snapshot from the highest-priority provider that returned one, so its prices share a
    timestamp. For renamed coins, the new symbol takes precedence. Coins without a price are dropped.
    """
    snapshots = ticker_snapshots(responses).filter(F.size("tickers") > 0)
    candidates = snapshots.select(
        "run_id", "provider", "response_id", "nested", "tickers"
    )
    tickers = keep_first(candidates, ["run_id"], "provider", "response_id").select(
        "*", F.inline("tickers")
    )

    original_pairs = coins.select(
        "symbol",
        add_suffix("symbol", "USDT").alias("pair"),
        F.lit(False).alias("renamed"),
    )
    pairs = original_pairs.unionByName(
        _get_renamed_pairs(coins).withColumn("renamed", F.lit(True))
    )
    priority = F.struct(
        "renamed",
        F.when(F.col("renamed"), -F.col("position")).otherwise(F.col("position")),
    )
    prices = (
        tickers.join(pairs, "pair")
        .filter(F.col("nested") | ~F.col("renamed"))
        .groupBy("run_id", "response_id", "symbol")
        .agg(F.max_by("price", priority).alias("usdt"))
        .filter(F.col("usdt") != 0)
    )

    rates = with_fx_rate(
        responses.select("response_id", "provider", "fetched_at"), quotes, "fetched_at"
    )
    return prices.join(rates, "response_id").select(
        "run_id",
        "symbol",
        "provider",
        "fetched_at",
        "usdt",
        "usd_inr",
        (F.col("usdt") * F.col("usd_inr")).alias("inr"),
    )


def price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price all registered coins in USDT and INR at each refresh."""
    responses = load_responses(spark, data_dir, "tickers")
    return build_price_snapshots(
        responses, load(spark, data_dir, "coins"), load(spark, data_dir, "quotes")
    )
