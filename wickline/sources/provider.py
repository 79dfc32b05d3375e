"""A Spark data source that paginates backwards through a rate-limited, unreliable candle provider.

The input is a directory of *page ranges*: a series, the ``cursor`` to start from, and the ``floor`` to stop at. Each
range file maps to one partition and one connection. The source emits one row per requested page. It parses a page only
to drive pagination; Spark parses the candles.
"""

from __future__ import annotations

import json
import logging
import math
import re
import sys
import time
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wickline.sources.worker_files import resolve

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_PAGE_LIMIT = 2_000

_PAGE_SCHEMA = pa.schema(
    {
        "symbol": pa.string(),
        "timeframe": pa.string(),
        "floor": pa.int64(),
        "page": pa.int32(),
        "to_ts": pa.int64(),
        "calls": pa.int32(),
        "failed": pa.bool_(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)

# JSON paths that may hold a page's records, in lookup order, and the numeric fields each record requires.
_ENVELOPE_PATHS = (("Data", "Data"), ("Data",), ("data",))
_REQUIRED_FIELDS = ("TIMESTAMP", "OPEN", "HIGH", "LOW", "CLOSE")
_DECIMAL_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
_EPOCH_LIMIT = 1e10


class ProviderResponse(NamedTuple):
    """The response to one provider call. ``page_limit`` is the maximum number of records requested."""

    http_status: int | None = None
    body: str | None = None
    page_limit: int | None = None


# Called on an executor with a symbol, a timeframe and the latest timestamp to fetch. An exception counts as a failure.
Provider = Callable[[str, str, int], ProviderResponse]


@dataclass(frozen=True)
class RateLimitConfig:
    """Request limits: the job-wide minimum interval between calls, attempts per page, and concurrent connections."""

    pause_seconds: float = 0.5
    calls_per_page: int = 3
    connections: int = 8

    def __post_init__(self) -> None:
        if self.pause_seconds < 0 or min(self.calls_per_page, self.connections) < 1:
            raise ValueError(
                "The pause cannot be negative, and a page needs a call and a connection."
            )


@dataclass
class PageRangePartition(InputPartition):
    """An input partition for one page range file. ``number`` is its index among ``total`` connections."""

    file: str
    number: int
    total: int

    def turns(self, pause_seconds: float) -> Iterator[None]:
        """Block until this connection's next rate-limit slot on each iteration.

        Time is divided into slots of ``pause_seconds``, assigned to connections round-robin. This keeps calls that
        far apart without coordination between tasks, even when a task is retried on another executor.
        """
        cycle_seconds = pause_seconds * self.total
        slot_offset = pause_seconds * self.number
        cycle_index = -1
        while True:
            if cycle_seconds:
                cycle_index = max(
                    cycle_index + 1,
                    math.ceil((time.time() - slot_offset) / cycle_seconds),
                )
                time.sleep(
                    max(cycle_index * cycle_seconds + slot_offset - time.time(), 0)
                )
            yield


class PageReader(DataSourceReader):
    """Paginates each range from its cursor, never requesting a page past the stopping point."""

    def __init__(
        self, folder: str, provider: Provider, pacing: RateLimitConfig
    ) -> None:
        self.folder = folder
        self.provider = provider
        self.pacing = pacing

    def partitions(self) -> list[PageRangePartition]:
        nonempty_files = sorted(
            part.path
            for part in _open_dataset(self.folder).get_fragments()
            if part.count_rows()
        )
        return [
            PageRangePartition(file, index, len(nonempty_files))
            for index, file in enumerate(nonempty_files)
        ]

    def read(self, partition: PageRangePartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        rate_limiter = partition.turns(self.pacing.pause_seconds)
        for batch in ds.dataset(
            partition.file, filesystem=resolve(self.folder)[0]
        ).to_batches():
            for page_range in batch.to_pylist():
                for page in self._walk(page_range, rate_limiter):
                    yield pa.RecordBatch.from_pylist([page_range | page], _PAGE_SCHEMA)

    def _walk(
        self, page_range: dict[str, Any], rate_limiter: Iterator[None]
    ) -> Iterator[dict[str, Any]]:
        """Paginate backwards until the floor is reached, continuing just before each full page's oldest candle."""
        to_ts = page_range["cursor"]
        for page in count(1):
            response, records, attempts = self._ask(
                page_range["symbol"], page_range["timeframe"], to_ts, rate_limiter
            )
            yield {
                "page": page,
                "to_ts": to_ts,
                "calls": attempts,
                "failed": records is None,
            } | response._asdict()
            limit = (
                DEFAULT_PAGE_LIMIT
                if response.page_limit is None
                else response.page_limit
            )
            oldest_ts = min(_iter_valid_candle_timestamps(records or []), default=None)
            if (
                oldest_ts is None
                or len(records) < limit
                or not page_range["floor"] < oldest_ts <= to_ts
            ):
                return
            to_ts = oldest_ts - 1

    def _ask(
        self, symbol: str, timeframe: str, to_ts: int, rate_limiter: Iterator[None]
    ) -> tuple[ProviderResponse, list | None, int]:
        """Fetch a page with retries. Return the last response, its records (None on failure) and the attempt count."""
        for attempt in range(1, self.pacing.calls_per_page + 1):
            next(rate_limiter)
            try:
                response = self.provider(symbol, timeframe, to_ts)
            except Exception:
                logging.getLogger("wickline").exception(
                    "No page for %s %s up to %s", symbol, timeframe, to_ts
                )
                response = ProviderResponse()
            if (records := _parse_records(response)) is not None:
                break
        return response, records, attempt


def create_paged_source(
    name: str, provider: Provider, pacing: RateLimitConfig
) -> type[DataSource]:
    """Create a data source class to register as ``name``. Its ``path`` option is the URI of a page range directory.

    The provider is captured by the class instead of passed as an option, because it may hold an API key and options
    appear in query plans and logs.
    """

    class ProviderDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> StructType:
            return from_arrow_schema(_PAGE_SCHEMA)

        def reader(self, schema: StructType) -> PageReader:
            return PageReader(self.options["path"], provider, pacing)

    return ProviderDataSource


class _RowGroup(NamedTuple):
    """A Parquet row group of recorded responses, with the page keys of its ``first`` and ``last`` rows."""

    first: tuple[str, str, int]
    last: tuple[str, str, int]
    rows: ds.Fragment


class RecordedProvider:
    """Replays a page's recorded responses on successive calls, oldest first, then returns empty responses.

    Responses under ``folder`` are split into ``buckets`` subdirectories by the CRC-32 of their symbol, stored in small
    row groups, and sorted by series, newest page first. A call reads only its page's row groups and caches the last
    one, so paginating in this order decodes each row group once.
    """

    def __init__(self, folder: str, buckets: int) -> None:
        self.folder = folder
        self.buckets = buckets
        self._opened: dict[int, list[_RowGroup]] = {}
        self._decoded: tuple[_RowGroup, list[tuple[str, str, int]], pa.Table] | None = (
            None
        )
        self._page: tuple[str, str, int] | None = None
        self._answers: Iterator[ProviderResponse] = iter(())

    def __call__(self, symbol: str, timeframe: str, to_ts: int) -> ProviderResponse:
        if self._page != (symbol, timeframe, to_ts):
            self._answers, self._page = self._recorded(symbol, timeframe, to_ts), (
                symbol,
                timeframe,
                to_ts,
            )
        return next(self._answers, ProviderResponse())

    def _recorded(
        self, symbol: str, timeframe: str, to_ts: int
    ) -> Iterator[ProviderResponse]:
        bucket = zlib.crc32(symbol.encode()) % self.buckets
        page_key = (symbol, timeframe, -to_ts)
        if bucket not in self._opened:
            self._opened[bucket] = list(
                _iter_row_groups(f"{self.folder}/bucket={bucket}")
            )
        row_groups = self._opened[bucket]
        start = bisect_left(row_groups, page_key, key=lambda group: group.last)
        for group in row_groups[
            start : bisect_right(row_groups, page_key, key=lambda group: group.first)
        ]:
            if self._decoded is None or self._decoded[0] is not group:
                responses = group.rows.to_table(
                    columns=list(ProviderResponse._fields), use_threads=False
                )
                self._decoded = group, _get_page_keys(group.rows), responses
            _, page_keys, responses = self._decoded
            for row_index in range(
                bisect_left(page_keys, page_key), bisect_right(page_keys, page_key)
            ):
                yield ProviderResponse(
                    *(column[row_index].as_py() for column in responses.columns)
                )


def _iter_row_groups(uri: str) -> Iterator[_RowGroup]:
    """Yield a bucket's row groups in order, without reading response bodies."""
    for file in sorted(_open_dataset(uri).get_fragments(), key=lambda file: file.path):
        for fragment in file.split_by_row_group():
            if page_keys := _get_page_keys(fragment):
                yield _RowGroup(page_keys[0], page_keys[-1], fragment)


def _get_page_keys(fragment: ds.Fragment) -> list[tuple[str, str, int]]:
    """Return each response's page key. Timestamps are negated so the keys are in ascending order."""
    keys = fragment.to_table(
        columns=["symbol", "timeframe", "to_ts"], use_threads=False
    ).to_pydict()
    return [
        (symbol, timeframe, -to_ts) for symbol, timeframe, to_ts in zip(*keys.values())
    ]


def _open_dataset(uri: str) -> ds.Dataset:
    filesystem, path = resolve(uri)
    return ds.dataset(path, filesystem=filesystem)


def _parse_records(response: ProviderResponse) -> list | None:
    """Parse a response's records, keeping numbers as strings. Return None for a failed or malformed response."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON.")

    if response.http_status != 200:
        return None
    try:
        document = json.loads(
            response.body or "",
            parse_int=str,
            parse_float=str,
            parse_constant=reject_constant,
        )
    except (ValueError, RecursionError):
        return None
    for envelope_path in _ENVELOPE_PATHS:
        node = document
        for field in envelope_path:
            node = node.get(field) if isinstance(node, dict) else None
        if isinstance(node, list):
            return node
    return None


def _iter_valid_candle_timestamps(records: list) -> Iterator[int]:
    """Yield the timestamp of each record that has an in-range timestamp and four finite prices."""
    for record in records:
        values = [
            record.get(field) if isinstance(record, dict) else None
            for field in _REQUIRED_FIELDS
        ]
        if all(
            isinstance(value, str)
            and _DECIMAL_PATTERN.fullmatch(value)
            and math.isfinite(float(value))
            for value in values
        ):
            if 0 <= (seconds := float(values[0])) < _EPOCH_LIMIT:
                yield int(seconds)
