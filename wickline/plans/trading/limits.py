"""Per-order notional limits and daily budgets per user, exchange mode and UTC day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.domain import DAY
from wickline.functions.numbers import finite, sum_or_zero
from wickline.functions.times import MICROS, utc_date
from wickline.operators.budget import allocate_budget
from wickline.operators.reduction import Range, within
from wickline.plans.ledgers import (
    open_ledger_table,
    get_latest_per_user,
    append_new_entries,
)
from wickline.plans.market.quote_book import QuoteBook, compute_time_ranges
from wickline.plans.trading.orders import (
    DEFAULT_ENABLED_MODES,
    EXCHANGE_MODES,
    orders_to_trades,
    read_orders,
    reject_reason,
    get_orders_with_fills,
    with_notional,
)
from wickline.session import checkpoint, resolve_output_folder
from wickline.sources.inputs import get_distinct_requests, load
from wickline.sources.maintained import month_index

# In USDT.
ORDER_LIMIT = 250.0
DAILY_LIMIT = 1_000.0

BUDGET_KEYS = ["user_id", "mode", "trade_date"]

_DAY_MICROS = DAY * MICROS


def aggregate_trades_by_budget(trades: DataFrame) -> DataFrame:
    """Aggregate ``trade_count`` and notional ``spent`` per budget key, across both sides and all statuses."""
    grouped = trades.withColumn(
        "trade_date", utc_date(F.unix_seconds("created_at"))
    ).groupBy(*BUDGET_KEYS)
    return grouped.agg(
        F.count("*").alias("trade_count"),
        sum_or_zero(finite("notional_value")).alias("spent"),
    )


def filter_trades_by_days(trades: DataFrame, day_ranges: Sequence[Range]) -> DataFrame:
    """Filter trades to the given ranges of UTC epoch days. Budgets reset daily, so other days are not needed."""
    time_ranges = [
        (first * _DAY_MICROS, (last + 1) * _DAY_MICROS - 1)
        for first, last in day_ranges
    ]
    return trades.filter(
        within(
            "created_at", time_ranges, lambda micros: F.timestamp_micros(F.lit(micros))
        )
    )


def to_day_ranges(time_ranges: Sequence[Range]) -> list[Range]:
    """Convert ranges of epoch microseconds to ranges of UTC epoch days."""
    return [(first // _DAY_MICROS, last // _DAY_MICROS) for first, last in time_ranges]


def daily_notional(
    spark: SparkSession, data_dir: str, daily_limit: float = DAILY_LIMIT
) -> DataFrame:
    """Compute the traded notional and remaining budget per user, mode and day. Paper trading has no limit."""
    remaining = F.when(
        F.col("mode") != "paper", F.greatest(daily_limit - F.col("spent"), F.lit(0.0))
    )
    totals = aggregate_trades_by_budget(load(spark, data_dir, "trades"))
    return totals.select(
        *BUDGET_KEYS,
        "trade_count",
        F.col("spent").alias("notional"),
        remaining.alias("remaining"),
    )


def recent_trades(spark: SparkSession, data_dir: str, count: int = 25) -> DataFrame:
    """Return the latest ``count`` trades for each user."""
    return get_latest_per_user(load(spark, data_dir, "trades"), count)


def _with_budget_keys(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "mode": F.col("exchange_mode"),
            "trade_date": utc_date(F.unix_seconds("received_at")),
        }
    )


def get_valid_orders(requests: DataFrame) -> DataFrame:
    """Return the well-formed orders of both exchange modes, with their budget keys."""
    orders = read_orders(requests, ["order"])
    return _with_budget_keys(
        orders.filter(reject_reason(EXCHANGE_MODES, check_symbol=False).isNull())
    )


def apply_order_limits(
    orders: DataFrame,
    quotes: DataFrame,
    opening_spend: DataFrame,
    order_limit: float = ORDER_LIMIT,
    daily_limit: float = DAILY_LIMIT,
) -> DataFrame:
    """Compute a ``decision`` for each priced order in request order, starting from ``spent`` in ``opening_spend``."""
    notional = F.col("notional")
    amount = F.when(notional <= order_limit, notional).alias("amount")
    priced_orders = with_notional(orders, quotes).filter(notional.isNotNull())
    budget_requests = priced_orders.select(
        *BUDGET_KEYS, "request_id", amount, notional.alias("charge")
    )
    decision = (
        F.when(F.col("amount").isNull(), "order_limit")
        .when(F.col("spent_before") + F.col("amount") > daily_limit, "daily_limit")
        .otherwise("accepted")
    )
    return allocate_budget(
        budget_requests, opening_spend, BUDGET_KEYS, "request_id", daily_limit
    ).select(
        "request_id",
        *BUDGET_KEYS,
        F.col("charge").alias("notional"),
        decision.alias("decision"),
        "spent_after",
    )


def order_limits(
    spark: SparkSession,
    data_dir: str,
    order_limit: float = ORDER_LIMIT,
    daily_limit: float = DAILY_LIMIT,
) -> DataFrame:
    """Replay the orders against both limits. Rejected orders use no budget, so a later, smaller order may still pass."""
    requests = load(spark, data_dir, "app_requests").filter(
        F.col("endpoint") == "order"
    )
    time_ranges = compute_time_ranges(requests, "received_at")
    quotes = QuoteBook.open(spark, data_dir).current_in(time_ranges)
    opening_spend = aggregate_trades_by_budget(
        filter_trades_by_days(
            load(spark, data_dir, "trades"), to_day_ranges(time_ranges)
        )
    )
    return apply_order_limits(
        get_valid_orders(requests), quotes, opening_spend, order_limit, daily_limit
    ).drop("trade_date")


def execute_orders(
    requests: DataFrame,
    quotes: DataFrame,
    opening_spend: DataFrame,
    enabled_modes: Sequence[str] = DEFAULT_ENABLED_MODES,
    order_limit: float = ORDER_LIMIT,
    daily_limit: float = DAILY_LIMIT,
) -> DataFrame:
    """Return every exchange order with its ``outcome``.

    Limits are checked against the quoted notional, but the budget is charged the fill value the exchange reports.
    """
    is_valid = F.col("valid")
    notional = F.col("notional")
    orders = _with_budget_keys(get_orders_with_fills(requests))
    checked_orders = orders.withColumn("valid", reject_reason(enabled_modes).isNull())
    priced_orders = checkpoint(
        with_notional(checked_orders, quotes)
        .withColumn("notional", F.when(is_valid, notional))
        .drop("quote")
    )

    charge = F.coalesce("fill.value", F.lit(0.0)).alias("charge")
    budget_requests = priced_orders.filter(notional <= order_limit).select(
        *BUDGET_KEYS, "request_id", notional.alias("amount"), charge
    )
    outcome = (
        F.when(~is_valid, "invalid")
        .when(notional.isNull(), "no_quote")
        .when(notional > order_limit, "order_limit")
        .when(F.col("spent_before") + notional > daily_limit, "daily_limit")
        .when(F.col("fill").isNull(), "refused")
        .otherwise("booked")
    )
    prior_spend = allocate_budget(
        budget_requests, opening_spend, BUDGET_KEYS, "request_id", daily_limit
    ).select("request_id", "spent_before")
    return priced_orders.join(prior_spend, "request_id", "left").withColumn(
        "outcome", outcome
    )


def execute_exchange_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    enabled_modes: Sequence[str] = DEFAULT_ENABLED_MODES,
    order_limit: float = ORDER_LIMIT,
    daily_limit: float = DAILY_LIMIT,
) -> DataFrame:
    """Validate, price and limit-check exchange orders, then idempotently book the recorded fills of those that pass.

    Ledger reads are pruned to the orders' month partitions, and only trades on the orders' days are aggregated.
    """
    ledger = open_ledger_table(
        spark, data_dir, resolve_output_folder(spark, out_dir), "trades"
    )
    requests = load(spark, data_dir, "app_requests").filter(
        F.col("endpoint") == "order"
    )
    time_ranges = compute_time_ranges(requests, "received_at")
    quotes = QuoteBook.open(spark, data_dir, out_dir).current_in(time_ranges)
    day_ranges = to_day_ranges(time_ranges)
    pruned_trades = ledger.read_partitioned().filter(
        within("month", day_ranges, lambda day: month_index(F.lit(day * DAY)))
    )
    # Exclude trades that an earlier run booked for these same requests, so a rerun does not double-count them.
    stored_trades = filter_trades_by_days(pruned_trades, day_ranges)
    has_request_id = F.col("request_id").isNotNull()
    other_request_trades = stored_trades.filter(has_request_id).join(
        get_distinct_requests(requests, ["order"]), "request_id", "left_anti"
    )
    opening_spend = aggregate_trades_by_budget(
        stored_trades.filter(~has_request_id).unionByName(other_request_trades)
    )
    orders = execute_orders(
        requests, quotes, opening_spend, enabled_modes, order_limit, daily_limit
    )

    is_booked = F.col("outcome") == "booked"
    append_new_entries(ledger, orders_to_trades(orders.filter(is_booked)))
    return orders.select(
        "request_id",
        "outcome",
        "notional",
        F.when(is_booked, F.col("fill.value")).alias("booked_value"),
    )
