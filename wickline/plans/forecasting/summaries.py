"""Render forecast summaries and validate that summary responses include their required warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions import all_of
from wickline.functions.text import price_text
from wickline.sources.inputs import load, load_responses

SUMMARY_TEMPLATE = (
    "The price of %s is predicted to move from %s to %s. "
    "WARNING: Crypto trading involves high risk. This is not financial advice."
)

_MAX_DISPLAY_PRICE = 1e12


def summary_texts(
    spark: SparkSession, data_dir: str, template: str = SUMMARY_TEMPLATE
) -> DataFrame:
    """Render the template with the coin name and both prices for each stored forecast whose prices are in range."""
    prices = {
        "previous_text": F.col("current_price"),
        "predicted_text": F.col("predicted_price"),
    }
    in_range = all_of(
        (price >= 0) & (price < _MAX_DISPLAY_PRICE) for price in prices.values()
    )
    coin_names = load(spark, data_dir, "coins").select(
        F.col("symbol").alias("coin"), "name"
    )
    forecasts = (
        load(spark, data_dir, "predictions").filter(in_range).join(coin_names, "coin")
    )
    formatted = forecasts.withColumns(
        {name: price_text(F.abs(price)) for name, price in prices.items()}
    )
    return formatted.select(
        "id",
        "coin",
        *prices,
        F.format_string(template, "name", *prices).alias("summary"),
    )


def summary_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every summary response contains the required phrases for its coin (case-insensitive)."""
    lowercase_phrases = F.transform(F.coalesce("required_phrases", F.array()), F.lower)
    phrases = F.array_sort(
        F.array_distinct(F.filter(lowercase_phrases, lambda phrase: phrase != ""))
    )
    rules = load(spark, data_dir, "coins").select("symbol", phrases.alias("phrases"))

    text = F.lower(
        F.coalesce(F.when(F.col("http_status") == 200, F.col("body")), F.lit(""))
    )
    responses = load_responses(spark, data_dir, "summary")
    summaries = responses.select(
        "response_id", F.col("subject").alias("symbol"), text.alias("text")
    )
    missing_phrases = F.filter(
        "phrases", lambda phrase: ~F.col("text").contains(phrase)
    )
    checked = summaries.join(rules, "symbol").withColumn("absent", missing_phrases)
    return checked.select(
        "response_id",
        "symbol",
        F.size("phrases").alias("phrase_count"),
        F.array_join("absent", ";").alias("missing"),
        (F.size("absent") == 0).alias("passed"),
    )
