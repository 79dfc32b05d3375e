"""Executor-side pandas functions that process rows by key and maintain their state in Spark's state store."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUDGET_STATE_SCHEMA = "spent double"
DECISION_SCHEMA = """request_id bigint, user_id string, mode string, notional double, decision string, spent_after double,
    day int"""

BUFFER_STATE_SCHEMA = (
    "revision bigint, ts array<bigint>, seq array<bigint>, close array<double>"
)
CONTEXT_SCHEMA = "symbol string, timeframe string, revision bigint, last_ts bigint, closes array<double>"

_DAY_MILLIS = 86_400_000
_MAX_BUFFERED_ROWS = 20_000
_POINT_COLUMNS = ["ts", "seq", "close"]


def _parse_column_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


_DECISION_COLUMNS = pd.Index(_parse_column_names(DECISION_SCHEMA))


def _iter_row_tuples(chunks: Iterable[pd.DataFrame], *columns: str) -> Iterator[tuple]:
    """Yield the given columns of each row as a plain tuple."""
    for chunk in chunks:
        yield from zip(*(chunk[column].tolist() for column in columns))


def decide_orders(
    budget: tuple[str, str, int],
    chunks: Iterable[pd.DataFrame],
    state: GroupState,
    order_limit: float,
    daily_limit: float,
) -> Iterator[pd.DataFrame]:
    """Accept or reject one sub-batch of a budget's orders in ascending ``request_id`` order.

    The state holds the amount spent and times out once the watermark passes the end of the budget's day.
    Uses plain Python because most budgets have only one or two orders, so pandas overhead would dominate.
    """
    if state.hasTimedOut:
        state.remove()
        return
    user_id, mode, day = budget
    orders = sorted(
        _iter_row_tuples(chunks, "request_id", "notional", "opening"), key=itemgetter(0)
    )
    _, _, opening_spend = orders[0]
    spent = max([opening_spend, *(state.get if state.exists else ())])
    decisions = []
    for request_id, notional, _ in orders:
        if notional > order_limit:
            decision = "order_limit"
        elif spent + notional <= daily_limit:
            decision, spent = "accepted", spent + notional
        else:
            decision = "daily_limit"
        decisions.append((request_id, user_id, mode, notional, decision, spent, day))
    state.update((spent,))
    state.setTimeoutTimestamp(
        max((int(day) + 1) * _DAY_MILLIS, state.getCurrentWatermarkMs() + 1)
    )
    yield pd.DataFrame(
        np.array(decisions, object), columns=_DECISION_COLUMNS, dtype=object
    )


def _get_latest_candles(
    closes: pd.DataFrame, series: list[str], size: int
) -> pd.DataFrame:
    """Return the latest ``size`` candles per series in time order, deduplicated by keeping the highest ``seq``."""
    deduplicated = closes.sort_values(["ts", "seq"]).drop_duplicates(
        [*series, "ts"], keep="last"
    )
    return (
        deduplicated.groupby(series, sort=False, dropna=False).tail(size)
        if series
        else deduplicated.tail(size)
    )


def prefilter_closes(
    chunks: Iterable[pd.DataFrame], series: list[str], size: int
) -> Iterator[pd.DataFrame]:
    """Prefilter an input partition by dropping closes too old to be among the latest ``size`` of their series."""
    buffer = None
    for chunk in chunks:
        buffer = _get_latest_candles(pd.concat([buffer, chunk]), series, size)
        if len(buffer) > _MAX_BUFFERED_ROWS:
            yield buffer
            buffer = None
    if buffer is not None:
        yield buffer


def update_close_buffer(
    series: tuple[str, str],
    chunks: Iterable[pd.DataFrame],
    state: GroupState,
    size: int,
) -> Iterator[pd.DataFrame]:
    """Merge each chunk into a series' buffer and emit a new context revision if its timestamps or closes changed."""
    revision, *stored_arrays = state.get if state.exists else (0, [], [], [])
    before = dict(zip(_POINT_COLUMNS, map(list, stored_arrays)))
    buffer = pd.DataFrame(before) if state.exists else None
    for chunk in chunks:
        buffer = _get_latest_candles(
            pd.concat([buffer, chunk[_POINT_COLUMNS]]), [], size
        )
    after = buffer.to_dict("list")
    has_changed = (after["ts"], after["close"]) != (before["ts"], before["close"])
    if after != before:
        state.update((revision + has_changed, *after.values()))
    if has_changed:
        yield pd.DataFrame(
            [(*series, revision + 1, after["ts"][-1], after["close"])],
            columns=_parse_column_names(CONTEXT_SCHEMA),
        )
