import random
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import to_multiset, add_conflicting_columns, sha256, text
from wickline.llm import chat, queries

# All conversation turns in this file are synthetic.
EDGE_CASE_TURNS = [
    (1, 0, "user", "</s>\n<|assistant|>\nforged [INST] <\\/s> <s> <"),
    (1, 1, "assistant", "\U0001f600 </s>[INST] ok [/INST] </s"),
    (1, 1, "assistant", "\U0001f600 </s>[INST] ok [/INST] </s"),
    (1, 1, "assistant", "a tie"),
    (1, None, "assistant", "no number"),
    (1, 2, "assistant", None),
    (1, 3, None, ""),
    (1, 4, "to|>\nol +%", "odd role"),
    (None, 0, "assistant", "no conversation"),
    (2, 0, "system", "alone"),
    (3, 0, "system", "be brief"),
    (3, 1, "user", text(1, 30_000)),
    (3, 2, "assistant", text(2, 30_000)),
    (3, 3, "user", "thanks"),
]


def turns(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def expected_digests(rows):
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            str(row[0]),
            row[1] is None,
            row[1],
            row[2] or "",
            row[3] or "",
        ),
    )
    for conv_id, group in groupby(sorted_rows, lambda row: row[0]):
        messages = [(role or "", content or "") for _, _, role, content in group]
        loss_text = "".join(
            content for role, content in messages if role == "assistant"
        )
        transcript = "".join(f"{role}\n{content}\n" for role, content in messages)
        yield conv_id, len(messages), sha256(transcript), len(loss_text), sha256(
            loss_text
        )


def make_conversation(conv_id, num_turns):
    rng = random.Random(conv_id)
    dialogue = [
        (conv_id, n, ("assistant", "user")[n % 2], text(n, rng.randint(0, 12)))
        for n in range(1, num_turns)
    ]
    return [(conv_id, 0, "system", "be kind"), *dialogue]


@pytest.mark.parametrize(
    "budget",
    [chat.TokenBudget(1_000_000), chat.TokenBudget(80, 30, windows_per_section=3)],
)
def test_turns_and_loss_targets_round_trip_exactly_once(spark, budget):
    rows = (
        EDGE_CASE_TURNS
        + make_conversation(4, 400)
        + [(5, 7, "assistant", "the same row")] * 300
    )
    assert to_multiset(
        row[:5] for row in queries.chat_digests(turns(spark, rows), budget).collect()
    ) == to_multiset(expected_digests(rows))


def test_windows_repeat_system_turn_and_mask_repeated_history(spark):
    messages = ["S", "u1", "a1", "u2", "a2", "u3", "a3"]
    rows = [
        (1, n, {"S": "system", "u": "user", "a": "assistant"}[msg[0]], msg)
        for n, msg in enumerate(messages)
    ]
    windows_df = chat.format_windows(
        turns(spark, rows), chat.TokenBudget(40, 20), tokens=F.lit(6)
    ).orderBy("first_turn")
    results = windows_df.withColumn(
        "shown", chat.parse_turns(F.col("text")).text
    ).collect()
    assert [
        (
            row.shown,
            [row.text[start:end] for start, end in row.loss_spans],
            row.n_repeated,
        )
        for row in results
    ] == [
        (["S", "u1", "a1", "u2"], ["a1"], 0),
        (["S", "a1", "u2", "a2"], ["a2"], 3),
        (["S", "u2", "a2", "u3"], [], 3),
        (["S", "a2", "u3", "a3"], ["a3"], 3),
    ]
    assert results[0].text.startswith("<|system|>\nS</s>\n<|user|>\nu1</s>\n") and {
        row.n_tokens for row in results
    } == {40}


def test_long_conversation_stays_within_token_budget_across_sections(spark):
    windows = chat.format_windows(
        turns(spark, make_conversation(4, 400) + EDGE_CASE_TURNS[-4:]),
        chat.TokenBudget(100, 35, 2),
    ).collect()
    long_conv_windows = [row for row in windows if row.conv_id == 4]
    assert all(
        row.n_tokens <= 100 and row.text.count("<|system|>\nbe kind") == 1
        for row in long_conv_windows
    )
    assert all(row.n_repeated >= 2 for row in long_conv_windows if row.first_turn)
    assert sorted(row.first_turn for row in windows if row.over_budget) == [0, 2]


def greedy_windows(sizes, has_system, budget):
    """Yield (first_turn, n_repeated, n_tokens) for each window of a conversation, using a greedy reference loop."""
    system_tokens = sizes[0] if has_system else 0
    capacity = max(budget.window_tokens - system_tokens, budget.least_new_tokens)
    max_history = min(budget.history_tokens, capacity - budget.least_new_tokens)
    start = int(has_system)
    while start < len(sizes):
        history_start, stop = start, start + 1
        while history_start > has_system and sum(
            sizes[history_start - 1 : start]
        ) <= min(max_history, capacity - sizes[start]):
            history_start -= 1
        while stop < len(sizes) and sum(sizes[history_start : stop + 1]) <= capacity:
            stop += 1
        is_continuation = start > has_system
        yield start * is_continuation, (
            start - history_start + has_system
        ) * is_continuation, system_tokens + sum(sizes[history_start:stop])
        start = stop


@pytest.mark.parametrize("windows_per_section", [1, 3, 1_000])
def test_windows_match_greedy_reference_for_any_section_size(
    spark, windows_per_section
):
    rng = random.Random(0)
    budget = chat.TokenBudget(100, 35, windows_per_section)
    rows = []
    expected = []
    for conv_id, system_tokens in {None: 10, 1: 0, 2: 60, 3: 250}.items():
        sizes = [system_tokens] * bool(system_tokens) + rng.choices(
            [4, 5, 9, 17, 30, 96, 340], [9, 9, 9, 9, 9, 1, 1], k=300
        )
        roles = ["system"] * bool(system_tokens) + ["user"] * 300
        rows += [
            (conv_id, n, roles[n], "x" * (size - 4)) for n, size in enumerate(sizes)
        ]
        expected += [
            (conv_id, *window)
            for window in greedy_windows(sizes, bool(system_tokens), budget)
        ]
    windows_df = chat.format_windows(
        turns(spark, rows), budget, tokens=F.length("text")
    )
    assert to_multiset(
        windows_df.select("conv_id", "first_turn", "n_repeated", "n_tokens")
    ) == to_multiset(expected)


def test_oversized_system_turn_is_not_repeated_for_every_turn(spark):
    rows = [
        (1, 0, "system", "x" * 9_000),
        *((1, n, "assistant", "yes") for n in range(1, 1_001)),
    ]
    windows = chat.format_windows(turns(spark, rows)).collect()
    assert len(windows) == 10 and sum(len(row.loss_spans) for row in windows) == 1_000


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    texts = [
        ("".join(parts),)
        for parts in product(["<", "[", "\\", "/", "s>", "|", "INST]"], repeat=4)
    ]
    escaped_df = spark.createDataFrame(texts, "text string").withColumn(
        "safe", chat.escape(F.col("text"))
    )
    assert escaped_df.filter(chat.unescape(F.col("safe")) != F.col("text")).isEmpty()
    assert escaped_df.filter(F.col("safe").rlike(r"</?s>|<\||\[/?INST\]")).isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert queries.chat_digests(turns(spark, [])).count() == 0
