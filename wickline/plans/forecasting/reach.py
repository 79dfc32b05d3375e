"""Read forecast lookback windows from the serving table, using partition pruning to skip older history.

Input closes must include ``cadence`` and ``month``, the partition columns of the stored table.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.domain import CANDLE_KEY, CONTEXT_SIZE, DAY, HOUR, SERVED_SERIES_KEY
from wickline.functions import all_of
from wickline.functions.numbers import integer_divide
from wickline.operators.recency import get_latest_n_per_key, filter_by_keys
from wickline.operators.reduction import compute_covering_ranges
from wickline.session import checkpoint, run_concurrently
from wickline.sources.maintained import month_index

# Lookback of the first and second scans, as multiples of the context size. A third scan covers all older data.
_LOOKBACK_FACTORS = (1.5, 12)

# Below this size, a full scan is faster than the dozen small jobs that a pruned read requires.
_SMALL_TABLE_BYTES = 4 << 20

# Requests separated by a longer gap are scanned as separate sessions. A shorter gap would not prune a month partition.
_SESSION_GAP_SECONDS = 30 * DAY


def get_latest_closes(
    closes: DataFrame, series: DataFrame, as_of: int, size: int = CONTEXT_SIZE
) -> DataFrame:
    """Return the latest ``size`` closes for each given ``coin`` and ``timeframe``, scanning the newest months first.

    ``as_of`` is only a hint for where the latest closes are likely to be. It does not affect the result.
    """
    age_bounds = [
        None,
        *(math.ceil(size * factor) for factor in _LOOKBACK_FACTORS),
        None,
    ]
    range_filters = [
        _age_between(as_of, min_age, max_age)
        for min_age, max_age in pairwise(age_bounds)
    ]
    return get_latest_n_per_key(closes, series, ["ts", "id"], size, range_filters)


def get_lookback_closes(closes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the closes needed to serve each request as of its ``received_at`` time.

    Requests are split into a few sessions at long gaps, and each session is scanned only for its own series, so an
    isolated request does not force a read of the months between it and the others. A small table is returned unfiltered,
    which does not affect the forecasts.
    """
    if (
        closes._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < _SMALL_TABLE_BYTES
    ):
        return closes
    request_ts = F.unix_seconds("received_at")
    ts_bounds = F.array(F.min(request_ts), F.max(request_ts)).alias("ends")
    daily_bounds = requests.groupBy(
        *SERVED_SERIES_KEY, integer_divide(request_ts, DAY)
    ).agg(ts_bounds)
    request_times = checkpoint(
        daily_bounds.select(*SERVED_SERIES_KEY, F.explode("ends").alias("moment"))
    )
    sessions = compute_covering_ranges(
        request_times, "moment", worth_skipping=_SESSION_GAP_SECONDS
    )
    session_closes = run_concurrently(
        closes.sparkSession,
        *[
            partial(_get_session_closes, closes, request_times, *session)
            for session in sessions
        ],
    )
    combined = reduce(DataFrame.unionByName, session_closes, closes.limit(0))
    # Deduplicate, since the lookback windows of different sessions can overlap.
    return (
        combined.dropDuplicates([*CANDLE_KEY, "id"]) if len(sessions) > 1 else combined
    )


def _get_session_closes(
    closes: DataFrame, asked: DataFrame, first: int, last: int
) -> DataFrame:
    """For series requested from ``first`` to ``last``, return the closes in that range plus one preceding context window."""
    series = checkpoint(
        asked.filter(F.col("moment").between(first, last))
        .select(*SERVED_SERIES_KEY)
        .distinct()
    )
    lookback_closes = get_latest_closes(
        closes.filter(_starts_between(None, first + 1)), series, as_of=first
    )
    return lookback_closes.unionByName(
        filter_by_keys(
            closes.filter(_starts_between(first + 1, last + 1)), series, "ts"
        )
    )


def _starts_between(start: int | None, end: int | None) -> Column:
    """Build a filter for ``start <= ts < end``, with ``month`` bounds for partition pruning. One bound may be None."""
    predicates = []
    if start is not None:
        predicates += [
            F.col("ts") >= start,
            F.col("month") >= month_index(F.lit(start)),
        ]
    if end is not None:
        predicates += [F.col("ts") < end, F.col("month") <= month_index(F.lit(end))]
    return all_of(predicates)


def _age_between(as_of: int, min_age: int | None, max_age: int | None) -> Column:
    """Build a filter for ``min_age < age <= max_age``, with age in candle intervals before ``as_of``. None is unbounded."""

    def build_filter(interval_seconds: int) -> Column:
        return _starts_between(
            *(
                None if age is None else as_of - age * interval_seconds
                for age in (max_age, min_age)
            )
        )

    is_hourly = F.col("cadence") == "hourly"
    return (is_hourly & build_filter(HOUR)) | (~is_hourly & build_filter(DAY))
