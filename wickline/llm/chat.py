"""Format conversations as training windows that fit a token budget, with a loss mask selecting the assistant's text.

A turn is rendered as ``<|role|>``, a newline, its text, ``</s>`` and a newline. Control tokens inside a text are
escaped with a backslash after their first character, in addition to any already there, so text cannot be mistaken for
a template marker and escaping is always reversible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numbers import integer_divide
from wickline.llm.arrays import indices, bind_once
from wickline.llm.rows import assign_row_ids, normalise_text
from wickline.operators.lookup import Lookup
from wickline.operators.projection import with_columns_no_pushdown
from wickline.operators.scans import (
    overall,
    running,
    with_window_aggregates,
    with_sorted_slices,
)
from wickline.session import checkpoint

ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"

# Matches what follows the opening bracket in the control tokens of this template and of the common instruction format.
_CONTROL_TOKEN_PATTERN = r"(?:\||/?s>|/?INST\])"
_MARKER_TOKENS = 4


@dataclass(frozen=True)
class TokenBudget:
    """Token limits for a window and for the history it may repeat from earlier turns.

    ``windows_per_section`` sets how much of a conversation one task processes. It does not affect the output.
    """

    window_tokens: int = 2_048
    history_tokens: int = 512
    windows_per_section: int = 32

    def __post_init__(self) -> None:
        if (
            not 0 <= self.history_tokens < self.window_tokens
            or self.windows_per_section < 1
        ):
            raise ValueError(
                "The history must be smaller than a window, and a section must hold a window."
            )

    @property
    def section_tokens(self) -> int:
        """The size in tokens of a section, the part of a conversation that is collected into one row."""
        return self.window_tokens * self.windows_per_section

    @property
    def least_new_tokens(self) -> int:
        """The minimum token budget for new turns: a quarter of a window, unless the history leaves less."""
        return min(
            -(-self.window_tokens // 4), self.window_tokens - self.history_tokens
        )


def escape(text: Column) -> Column:
    """Escape the control tokens in a text."""
    return F.regexp_replace(text, rf"([<\[])(\\*+{_CONTROL_TOKEN_PATTERN})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Restore the control tokens escaped by :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*+{_CONTROL_TOKEN_PATTERN})", "$1$2")


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count at one token per four bytes, which is typical for subword vocabularies."""
    return F.ceil(F.octet_length(text) / 4)


def format_windows(
    turns_df: DataFrame,
    budget: TokenBudget = TokenBudget(),
    tokens: Column | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows of whole turns.

    Each window is filled greedily with new turns and identified by ``first_turn``, the rank of its first new turn. Each
    later window starts with ``n_repeated`` turns of context: the conversation's leading system turn, and as many recent
    turns as fit the history budget. ``loss_spans`` are code point ranges in the window's ``text``. They cover only the
    new assistant turns, so each response is a target exactly once. ``tokens`` is the token count of a row's text and
    is estimated by default.

    Turns are never truncated: an oversized turn is the only new turn of a window flagged ``over_budget``. A long system
    turn reduces the history budget first. New turns always get ``least_new_tokens``, even if the window then exceeds
    the budget, so the system turn is not repeated for every one of them.

    A null text or role is treated as empty, null turn numbers sort last, and null ids form one conversation. Ties on
    turn number are broken by role and text, and duplicate rows are kept as separate turns. Other columns are ignored;
    empty input gives empty output.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    token_count = (
        estimate_tokens(normalise_text())
        if tokens is None
        else F.greatest(tokens, F.lit(0))
    )
    normalised_df = turns_df.select(
        "conv_id",
        "turn",
        role.alias("role"),
        normalise_text().alias("text"),
        (token_count.cast("long") + _MARKER_TOKENS).alias("tokens"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = normalised_df.withColumn("key", F.struct("conv_id"))
    token_totals_df = keyed_df.groupBy("key").agg(F.sum("tokens").alias("tokens"))
    long_ids_df = checkpoint(
        token_totals_df.filter(F.col("tokens") > budget.section_tokens).select("key")
    )
    if long_ids_df.isEmpty():
        return _build_windows(
            _single_section_conversations(normalised_df, budget), budget
        )
    long_ids_lookup = Lookup(long_ids_df, ["key"])
    single_section_df = _single_section_conversations(
        long_ids_lookup.join(keyed_df, "turn", "left_anti"), budget
    )
    multi_section_df = _split_into_sections(
        _sliced_prefix_sums(
            long_ids_lookup.join(keyed_df, "turn", "left_semi").drop("key")
        ),
        budget,
    )
    return _build_windows(
        single_section_df.unionByName(
            _with_entry_indices(checkpoint(multi_section_df), budget)
        ),
        budget,
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted text back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, ROLE_CLOSE, 1)
        role = F.substr(header, F.lit(len(ROLE_OPEN) + 1))
        body = F.substr(turn, F.length(header) + len(ROLE_CLOSE) + 1)
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    return F.transform(F.array_remove(F.split(text, TURN_END), ""), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each span in a window's loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(text, span.start + 1, span.end - span.start)),
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.col("role"), F.col("text")]


def _render_turns(turns_df: DataFrame) -> DataFrame:
    """Add ``written`` (rendered text), ``head`` (header length) and ``system`` (a system turn's text and tokens)."""
    header = F.concat(F.lit(ROLE_OPEN), F.url_encode("role"), F.lit(ROLE_CLOSE))
    rendered = F.concat(header, escape(F.col("text")), F.lit(TURN_END))
    system_turn = F.when(F.col("role") == "system", F.struct("written", "tokens"))
    return turns_df.withColumns(
        {"head": F.length(header), "written": rendered}
    ).withColumn("system", system_turn)


def _prefix_sum_increments() -> dict[str, Column]:
    return {
        "rank": F.lit(1),
        "tokens_end": F.col("tokens"),
        "chars_end": F.length("written"),
    }


def _prefix_sums(turns_df: DataFrame) -> DataFrame:
    """Add each turn's rank, cumulative token and character counts, and the leading ``system`` turn, if any."""
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy(*_turn_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(increment).over(running_window)
        for name, increment in _prefix_sum_increments().items()
    }
    return _render_turns(turns_df).withColumns(
        {**running_sums, "system": F.first("system").over(running_window)}
    )


def _sliced_prefix_sums(turns_df: DataFrame) -> DataFrame:
    """Compute :func:`_prefix_sums` for conversations too long for one task, even if all turns tie on the sort key."""
    with_ids_df = assign_row_ids(turns_df).rows.select("row.*", "ticket")
    sliced_df = with_sorted_slices(
        with_ids_df, ["conv_id", *_turn_order(), "ticket"]
    ).drop("ticket")
    running_sums = {
        name: running(F.sum, increment.cast("long"))
        for name, increment in _prefix_sum_increments().items()
    }
    system_text = F.when(F.col("system").isNotNull(), F.col("text"))
    first_turn = overall(
        F.min, F.struct(F.isnull("turn"), "turn", "role", system_text, "system")
    )
    aggregated_df = with_window_aggregates(
        _render_turns(sliced_df),
        ["conv_id"],
        _turn_order(),
        "slice",
        opening=first_turn,
        **running_sums,
    )
    return aggregated_df.withColumn("system", F.col("opening.system"))


def _single_section_conversations(
    turns_df: DataFrame, budget: TokenBudget
) -> DataFrame:
    """Build the section rows for conversations that fit in one section, with ``entry`` at their first turn."""
    return _split_into_sections(_prefix_sums(turns_df), budget).withColumn(
        "entry", F.lit(0)
    )


def _reserved_system_tokens() -> Column:
    return F.coalesce(F.col("system.tokens"), F.lit(0))


def _split_into_sections(prefix_sums_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return one row per bounded section of a conversation, with its own turns and the overlap its windows may need.

    Offsets are in tokens from the end of the leading system turn, which is treated as having zero length.
    """
    start, end = (
        F.greatest(F.col("tokens_end") - _reserved_system_tokens() - delta, F.lit(0))
        for delta in (F.col("tokens"), 0)
    )
    offsets = (
        F.least(start, F.greatest(end - budget.window_tokens, F.lit(0))),
        start,
        start + budget.history_tokens,
    )
    first_section, own_section, last_section = (
        integer_divide(offset, budget.section_tokens) for offset in offsets
    )
    exploded_df = prefix_sums_df.withColumn(
        "section", F.explode(F.sequence(first_section, last_section))
    )
    turn = F.struct(
        (F.col("rank") - 1).alias("rank"),
        start.alias("start"),
        end.alias("end"),
        "chars_end",
        "head",
        "written",
        (F.col("role") == "assistant").alias("is_target"),
        (F.col("section") == own_section).alias("is_own"),
    )
    agg_exprs = [
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.first("system").alias("system"),
    ]
    return (
        exploded_df.groupBy("conv_id", "section")
        .agg(*agg_exprs)
        .filter(F.array_contains("turns.is_own", True))
    )


def _window_boundaries(
    turns: Column, entry_index: Column, budget: TokenBudget
) -> Column:
    """Compute the boundaries of the windows that start at a section's own turns, beginning at ``entry_index``.

    Each window has three turn indices: ``oldest`` (the earliest turn included, apart from the system turn), ``first``
    (the first new turn) and ``stop`` (the exclusive end).
    """
    available_tokens = F.greatest(
        budget.window_tokens - _reserved_system_tokens(), F.lit(budget.least_new_tokens)
    )
    history_tokens = F.least(
        available_tokens - budget.least_new_tokens, F.lit(budget.history_tokens)
    )

    def start_window(first: Column) -> Column:
        history_start = F.greatest(
            turns[first].start - history_tokens, turns[first].end - available_tokens
        )
        oldest = F.size(
            F.filter(
                indices(first),
                lambda i: (turns[i].start < history_start) | (turns[i].end == 0),
            )
        )

        def build_boundary(oldest: Column) -> Column:
            # A system turn is useless on its own, so always include the next turn, which has the same start offset.
            turns_before_stop = F.filter(
                turns,
                lambda turn: (turn.start <= turns[first].start)
                | (turn.end <= get_end_limit(oldest)),
            )
            return F.struct(
                oldest.alias("oldest"),
                first.alias("first"),
                F.size(turns_before_stop).alias("stop"),
            )

        return bind_once(oldest, build_boundary)

    def get_end_limit(oldest: Column) -> Column:
        return turns[oldest].start + available_tokens

    def accumulate_boundaries(acc: Column, i: Column) -> Column:
        is_window_start = turns[i].is_own & (
            i == F.coalesce(F.try_element_at(acc, F.lit(-1)).stop, entry_index)
        )
        return F.when(
            is_window_start, F.concat(acc, F.array(start_window(i)))
        ).otherwise(acc)

    empty_boundaries = F.array().cast(
        "array<struct<oldest: int, first: int, stop: int>>"
    )
    return F.aggregate(indices(F.size(turns)), empty_boundaries, accumulate_boundaries)


def _with_entry_indices(sections_df: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return the sections in which a window starts, with ``entry``, the index of the turn that starts the first one.

    The entry depends on all preceding windows, but it must be one of the few turns at the start of the section. For
    each of these candidates, a section can compute the next section's entry independently. The resulting links are
    followed from each conversation's first turn by pointer jumping (Wyllie, 1979), so no task processes a whole
    conversation.
    """
    turns = F.col("turns")
    max_entry_offset = F.col("section") * budget.section_tokens + budget.window_tokens

    def is_entry_candidate(i: Column) -> Column:
        return turns[i].is_own & (
            (turns[i].start <= max_entry_offset)
            | ~F.get(turns, i - 1).is_own.eqNullSafe(True)
        )

    candidates_df = sections_df.withColumn(
        "entry", F.explode(F.filter(indices(F.size(turns)), is_entry_candidate))
    )
    stop = F.element_at(_window_boundaries(turns, F.col("entry"), budget), -1).stop
    source, target = (
        F.struct("conv_id", (turns[0].rank + index).alias("rank"))
        for index in (F.col("entry"), stop)
    )
    links_df = checkpoint(
        candidates_df.select(
            "section", "entry", source.alias("source"), target.alias("target")
        )
    )

    reachable_df = links_df.filter("source.rank = 0").select("source")
    jumps_df = links_df.select("source", "target")
    while not jumps_df.isEmpty():
        reachable_df = checkpoint(
            reachable_df.union(jumps_df.join(reachable_df, "source").select("target"))
        )
        jumps_df = checkpoint(
            jumps_df.toDF("source", "via")
            .join(jumps_df.toDF("via", "target"), "via")
            .drop("via")
        )
    entries_df = links_df.join(reachable_df, "source").select(
        F.struct("source.conv_id", "section").alias("key"), "entry"
    )
    keyed_df = sections_df.withColumn("key", F.struct("conv_id", "section"))
    return Lookup(checkpoint(entries_df), ["key"]).join(keyed_df).drop("key")


def _build_windows(sections_df: DataFrame, budget: TokenBudget) -> DataFrame:
    def slice_turns(boundary: Column) -> Column:
        window_turns = F.slice(
            "turns", boundary.oldest + 1, boundary.stop - boundary.oldest
        )
        return F.struct(
            window_turns.alias("shown"),
            (boundary.first - boundary.oldest).alias("history"),
        )

    window_slices = F.transform(
        _window_boundaries(F.col("turns"), F.col("entry"), budget), slice_turns
    )
    window_turns = F.col("shown")
    history_count = F.col("history")
    windows_df = with_columns_no_pushdown(
        sections_df.select(
            "conv_id",
            "system",
            _reserved_system_tokens().alias("reserved"),
            F.inline(window_slices),
        ),
        system=F.when(window_turns[0].rank > 0, F.col("system")),
    )
    windows_df = with_columns_no_pushdown(
        windows_df, text=F.concat_ws("", F.col("system.written"), window_turns.written)
    )

    def build_loss_spans(char_offset: Column) -> Column:
        def get_body_span(turn: Column) -> Column:
            end = (turn.chars_end + char_offset).cast("int")
            start = end - F.length(turn.written) + turn.head
            return F.struct(start.alias("start"), (end - len(TURN_END)).alias("end"))

        return F.transform(
            F.filter(
                window_turns, lambda turn, i: turn.is_target & (i >= history_count)
            ),
            get_body_span,
        )

    n_tokens = (
        F.col("reserved") + F.element_at(window_turns, -1).end - window_turns[0].start
    )
    return windows_df.select(
        "conv_id",
        window_turns[history_count].rank.alias("first_turn"),
        "text",
        bind_once(
            F.length("text") - F.element_at(window_turns, -1).chars_end,
            build_loss_spans,
        ).alias("loss_spans"),
        (history_count + F.col("system").isNotNull().cast("int")).alias("n_repeated"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.window_tokens).alias("over_budget"),
    )
