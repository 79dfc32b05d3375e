"""Parse, validate and price orders, and normalize the exchange's execution reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.documents import parse_json_document, extract_text
from wickline.functions.numbers import parse_number
from wickline.functions.text import null_if_empty, quantity_text
from wickline.operators.projection import with_columns_no_pushdown
from wickline.plans.ledgers import open_ledger_table, append_new_entries
from wickline.plans.market.quote_book import QuoteBook
from wickline.plans.market.quotes import TESTNET, with_quote
from wickline.session import checkpoint, resolve_output_folder
from wickline.sources.inputs import get_distinct_requests, load

EXCHANGE_MODES = ("live", TESTNET)

# Live trading uses real money, so callers must enable it explicitly.
DEFAULT_ENABLED_MODES = (TESTNET,)

_PAIR_PATTERN = r"\A[A-Z0-9]{6,15}\z"

_ORDER_FIELDS = (
    "endpoint",
    "received_at",
    "user_id",
    "symbol",
    "side",
    "quantity",
    "exchange_mode",
    "confirm_live",
)


def read_orders(
    requests: DataFrame, endpoints: Sequence[str], fields: Sequence[str] = _ORDER_FIELDS
) -> DataFrame:
    """Select ``fields`` from the deduplicated orders, normalizing case and parsing ``quantity`` as a number."""
    normalized = {
        "symbol": F.upper("symbol"),
        "side": F.lower("side"),
        "quantity": parse_number("quantity"),
        "exchange_mode": F.coalesce(
            F.lower(null_if_empty("exchange_mode")), F.lit("live")
        ),
    }
    orders = get_distinct_requests(requests, endpoints, *fields)
    return with_columns_no_pushdown(
        orders, **{name: value for name, value in normalized.items() if name in fields}
    )


def reject_reason(enabled_modes: Sequence[str], check_symbol: bool = True) -> Column:
    """Return the first failed validation rule, or null. Paper orders skip the mode and confirmation checks."""
    is_paper = F.col("endpoint") == "paper"
    rules = {
        "unknown_mode": is_paper | F.col("exchange_mode").isin(*EXCHANGE_MODES),
        "mode_disabled": is_paper | F.col("exchange_mode").isin(list(enabled_modes)),
        "not_confirmed": is_paper | F.col("confirm_live"),
        "no_user": F.col("user_id") != "",
        "bad_symbol": (
            F.col("symbol").rlike(_PAIR_PATTERN) if check_symbol else F.lit(True)
        ),
        "bad_side": F.col("side").isin("buy", "sell"),
        "quantity_not_numeric": F.col("quantity").isNotNull(),
        "quantity_not_positive": F.col("quantity") > 0,
    }
    return F.coalesce(
        *[
            F.when(~is_valid.eqNullSafe(True), reason)
            for reason, is_valid in rules.items()
        ]
    )


def validate_orders(
    spark: SparkSession,
    data_dir: str,
    enabled_modes: Sequence[str] = DEFAULT_ENABLED_MODES,
) -> DataFrame:
    """Tag each exchange and paper order with the first validation rule it fails."""
    mode = (
        F.when(F.col("endpoint") == "paper", "paper")
        .otherwise(F.col("exchange_mode"))
        .alias("mode")
    )
    return read_orders(
        load(spark, data_dir, "app_requests"), ["order", "paper"]
    ).select(
        "request_id",
        mode,
        "symbol",
        "side",
        "quantity",
        reject_reason(enabled_modes).alias("reject_reason"),
    )


def with_notional(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the ``quote`` on each order's exchange as of ``received_at``, and the order's ``notional`` value."""
    quoted = with_quote(
        orders,
        quotes,
        F.col("symbol"),
        "received_at",
        on_testnet=F.col("exchange_mode") == TESTNET,
    )
    return quoted.withColumn("notional", F.col("quote.price") * F.col("quantity"))


def price_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Price each order with a positive quantity using the quote as of ``received_at``.

    If ``out_dir`` is set, a quote index is persisted there so that later runs read only the days that have orders.
    """
    endpoints = ["order", "paper"]
    fields = ("received_at", "symbol", "quantity", "exchange_mode")
    requests = load(spark, data_dir, "app_requests").filter(
        F.col("endpoint").isin(endpoints)
    )
    quotes = QuoteBook.open(spark, data_dir, out_dir).current_for(
        requests, "received_at"
    )
    return with_notional(
        read_orders(requests, endpoints, fields).filter(F.col("quantity") > 0), quotes
    ).select(
        "request_id",
        F.col("symbol").alias("pair"),
        "quantity",
        F.when(F.col("quote").isNull(), "no_quote").otherwise("priced").alias("status"),
        "quote.quote_id",
        "quote.price",
        "notional",
    )


def book_paper_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Book valid paper orders idempotently at the market quote as of ``received_at``. Trading limits do not apply."""
    requests = load(spark, data_dir, "app_requests").filter(
        F.col("endpoint") == "paper"
    )
    quotes = QuoteBook.open(spark, data_dir, out_dir).current_for(
        requests, "received_at"
    )
    quoted = with_quote(
        read_orders(requests, ["paper"]), quotes, F.col("symbol"), "received_at"
    )
    outcome = F.coalesce(
        reject_reason(()),
        F.when(F.col("quote").isNull(), "no_quote").otherwise("booked"),
    )
    price = F.when(F.col("outcome") == "booked", F.col("quote.price"))
    price_cols = {"executed_price": price, "notional_value": price * F.col("quantity")}
    outcomes = checkpoint(quoted.withColumn("outcome", outcome).withColumns(price_cols))

    trades = outcomes.filter(F.col("outcome") == "booked").select(
        "request_id",
        "user_id",
        "symbol",
        "side",
        "quantity",
        *price_cols,
        F.col("received_at").alias("created_at"),
    )
    ledger = open_ledger_table(
        spark, data_dir, resolve_output_folder(spark, out_dir), "trades"
    )
    append_new_entries(
        ledger, trades.withColumns({"mode": F.lit("paper"), "status": F.lit("filled")})
    )
    return outcomes.select("request_id", "outcome", *price_cols)


def get_orders_with_fills(requests: DataFrame) -> DataFrame:
    """Return exchange orders with a ``fill`` struct, which is null unless the execution report has an order ID."""

    def parse_amount(field: str) -> Column:
        return F.coalesce(
            parse_number(extract_text("report", f"$.{field}")), F.lit(0.0)
        )

    order_id = extract_text("report", "$.orderId")
    fill = F.struct(
        order_id.alias("order_id"),
        parse_amount("executedQty").alias("quantity"),
        parse_amount("cummulativeQuoteQty").alias("value"),
        F.coalesce(F.lower(extract_text("report", "$.status")), F.lit("filled")).alias(
            "status"
        ),
    )
    orders = read_orders(requests, ["order"], (*_ORDER_FIELDS, "report"))
    parsed = orders.withColumn(
        "report", parse_json_document("report", requests.sparkSession)
    )
    return with_columns_no_pushdown(
        parsed, fill=F.when(order_id.isNotNull(), fill)
    ).drop("report")


def orders_to_trades(orders: DataFrame) -> DataFrame:
    """Convert orders with a ``fill`` to trade ledger rows. Unexecuted orders keep their requested quantity."""
    executed_qty = F.col("fill.quantity")
    notional = F.col("fill.value")
    return orders.select(
        "request_id",
        "user_id",
        "symbol",
        "side",
        F.when(executed_qty != 0, executed_qty)
        .otherwise(F.col("quantity"))
        .alias("quantity"),
        F.when(executed_qty > 0, notional / executed_qty)
        .otherwise(0.0)
        .alias("executed_price"),
        notional.alias("notional_value"),
        F.col("exchange_mode").alias("mode"),
        "fill.status",
        F.col("received_at").alias("created_at"),
        F.col("fill.order_id").alias("exchange_order_id"),
        quantity_text("quantity").alias("sent_quantity"),
    )


def normalize_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the exchange's execution reports to trade ledger rows."""
    orders = get_orders_with_fills(load(spark, data_dir, "app_requests"))
    return orders_to_trades(
        orders.filter((F.col("quantity") > 0) & F.col("fill").isNotNull())
    )
