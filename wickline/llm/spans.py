"""Column expressions for finding and replacing text spans.

A span is a struct of ``start``, ``end``, ``kind`` and ``value``. Offsets are zero-based and measured in code points,
and the end is exclusive. Text must not be null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.llm.arrays import bind_once, prefix_scan

SPAN_SCHEMA = "struct<start: int, end: int, kind: string, value: string>"

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def span(start: Column, end: Column, kind: Column | str, value: Column) -> Column:
    """Build a span struct."""
    return F.struct(
        start.alias("start"),
        end.alias("end"),
        F.lit(kind).alias("kind"),
        value.alias("value"),
    )


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(f"array<{SPAN_SCHEMA}>")


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """Return spans for the leftmost non-overlapping matches of a pattern, which must not match the empty string.

    Spark does not report match offsets, so they are derived from the cumulative lengths of the matches and gaps.
    """

    def to_spans(values: Column) -> Column:
        lengths = F.zip_with(
            F.split(text, pattern),
            values,
            lambda gap, match: F.length(F.concat_ws("", gap, match)),
        )
        return bind_once(
            prefix_scan(lengths),
            lambda ends: F.transform(
                values,
                lambda match, index: span(
                    ends[index + 1] - F.length(match), ends[index + 1], kind, match
                ),
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return bind_once(
        matches,
        lambda values: F.when(F.size(values) > 0, to_spans(values)).otherwise(
            empty_spans()
        ),
    )


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per code point), so :func:`slice_fixed_width` need not scan from the start."""
    return F.encode(text, "UTF-32")


def slice_fixed_width(encoded: Column, start: Column, end: Column) -> Column:
    """Return the substring between two offsets of a text encoded by :func:`encode_fixed_width`."""
    return F.decode(
        F.concat(
            F.lit(_BYTE_ORDER_MARK),
            F.substring(encoded, start * 4 + 1, (end - start) * 4),
        ),
        "UTF-32",
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``value``. Overlapping spans are merged, using the value of the first in sort order."""
    return _splice_spans(
        text, spans, lambda item, max_end: F.when(item.start >= max_end, item.value)
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Overwrite the spans with spaces, preserving the offsets of the remaining text."""
    return _splice_spans(
        text,
        spans,
        lambda item, max_end: F.repeat(
            F.lit(" "), item.end - F.greatest(item.start, max_end)
        ),
    )


def _splice_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column, Column], Column]
) -> Column:
    """Replace spans using ``replacement_fn``, which takes a span and the maximum end offset of the preceding spans."""

    def assemble(encoded: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(item: Column, index: Column) -> Column:
            return F.concat(
                slice_fixed_width(encoded, max_ends[index], item.start),
                replacement_fn(item, max_ends[index]),
            )

        suffix = slice_fixed_width(encoded, F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def replace(sorted_spans: Column) -> Column:
        spliced = bind_once(
            prefix_scan(sorted_spans.end, F.greatest),
            lambda max_ends: bind_once(
                encode_fixed_width(text),
                lambda encoded: assemble(encoded, sorted_spans, max_ends),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, spliced).otherwise(text)

    return bind_once(F.sort_array(spans), replace)


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans of the given kinds, preserving their order."""
    return F.filter(spans, lambda item: item.kind.isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, reporting locations without exposing values."""
    return F.array_join(
        F.transform(
            spans, lambda item: F.concat_ws(":", item.kind, item.start, item.end)
        ),
        ",",
    )
