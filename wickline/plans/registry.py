"""Coin registry lookups. The registry grows with the market, so it is joined and never collected to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.text import add_suffix
from wickline.functions.times import explode_timeframes
from wickline.operators.lookup import Lookup


def get_registered_series(coins: DataFrame, *columns: str) -> DataFrame:
    """Return one row per coin and timeframe, with ``symbol``, ``timeframe`` and the requested registry columns."""
    return coins.select("symbol", explode_timeframes(), *columns)


def with_symbol(df: DataFrame, coins: DataFrame) -> DataFrame:
    """Add ``symbol`` by matching the file ``stem`` to a coin alias, falling back to the uppercased stem."""
    aliases = coins.groupBy(F.col("alias").alias("_alias")).agg(
        F.min("symbol").alias("symbol")
    )
    joined = df.join(aliases, F.lower("stem") == F.col("_alias"), "left")
    return joined.withColumn("symbol", F.coalesce("symbol", F.upper("stem"))).drop(
        "_alias"
    )


def with_model_name(df: DataFrame, coins: DataFrame) -> DataFrame:
    """Add ``model_name``: the coin's alias (or ``symbol`` if it has none), uppercased and suffixed with ``_INR``."""
    joined = df.join(coins.select("symbol", "alias"), "symbol", "left")
    return joined.withColumn(
        "model_name", add_suffix(F.upper(F.coalesce("alias", "symbol")), "_INR")
    ).drop("alias")


def parse_selection(selection: str | None) -> list[str]:
    """Parse a comma-separated list into trimmed, uppercase names. Return an empty list for ``all`` or empty input."""
    names = sorted(
        {name.strip().upper() for name in (selection or "").split(",")} - {""}
    )
    return [] if names == ["ALL"] else names


def select_coins(df: DataFrame, coins: DataFrame, selection: str | None) -> DataFrame:
    """Filter by a comma-separated list of symbols or model names. An empty selection or ``all`` keeps every row."""
    names = parse_selection(selection)
    if not names:
        return df
    alias_matches = coins.filter(
        add_suffix(F.upper("alias"), "_INR").isin(names)
    ).select("symbol", F.lit(True).alias("_named"))
    is_symbol_match = F.upper("symbol").isin(
        [name.removesuffix("_INR") for name in names]
    )
    return (
        Lookup(alias_matches, ["symbol"])
        .join(df, "symbol", "left")
        .filter(is_symbol_match | F.col("_named"))
        .drop("_named")
    )
