"""Read history pages stored in a table, so that multiple pages of a series can be parsed in parallel."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.domain import SERIES_KEY
from wickline.functions.text import before_suffix
from wickline.operators.lookup import Lookup
from wickline.operators.ranking import top_n
from wickline.operators.reduction import compute_covering_ranges, within
from wickline.session import checkpoint


class PageSource(Protocol):
    """Paginated candle source. A cursor row has ``symbol``, ``timeframe`` and ``cursor``, the latest time to fetch."""

    read_ahead: int

    def first_cursors(self) -> DataFrame:
        """Return each series' initial cursor, positioned at the end of its history."""

    def pages(self, cursors: DataFrame) -> DataFrame:
        """Return ``read_ahead`` pages per series, paging backwards from its cursor, or fewer if history is exhausted.

        Each row has all the cursor columns plus a distinct ``to_ts``, ``page_limit``, ``http_status`` and ``body``.
        """


@dataclass(frozen=True)
class RecordedPages:
    """Page source backed by one currency's recorded responses. Uses the latest response for each page."""

    responses: DataFrame
    read_ahead: int = 5_000
    currency: str = "USD"

    def answers(self) -> DataFrame:
        """Return all recorded history page responses, with a ``symbol`` column added."""
        suffix = f"-{self.currency}"
        history = self.responses.filter(
            (F.col("kind") == "history") & F.col("subject").endswith(suffix)
        )
        return history.withColumn("symbol", before_suffix("subject", suffix)).dropna(
            subset=["timeframe", "to_ts"]
        )

    @cached_property
    def _index(self) -> DataFrame:
        """The latest ``response_id`` for each page, computed once without reading response bodies."""
        return checkpoint(
            self.answers()
            .groupBy(*SERIES_KEY, "to_ts")
            .agg(F.max("response_id").alias("response_id"))
        )

    def first_cursors(self) -> DataFrame:
        return self._index.groupBy(*SERIES_KEY).agg(F.max("to_ts").alias("cursor"))

    def pages(self, cursors: DataFrame) -> DataFrame:
        remaining_pages = (
            Lookup(cursors, SERIES_KEY)
            .join(self._index, "to_ts")
            .filter(F.col("to_ts") <= F.col("cursor"))
        )
        next_pages = checkpoint(
            top_n(remaining_pages, SERIES_KEY, [F.desc("to_ts")], self.read_ahead).drop(
                "position"
            )
        )
        candidates = self.answers().filter(
            within(
                "response_id",
                compute_covering_ranges(
                    next_pages, "response_id", worth_skipping=1_000
                ),
            )
        )
        bodies = candidates.select("response_id", "page_limit", "http_status", "body")
        return Lookup(next_pages, ["response_id"]).join(bodies).drop("response_id")
