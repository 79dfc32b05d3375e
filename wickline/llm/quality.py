"""Document quality scoring with weak supervision: rules vote or abstain, and a label model weights their votes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import indices, bind_once, total
from wickline.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from wickline.llm.rows import KEY, with_document_key, drop_rejected
from wickline.operators.projection import with_columns_no_pushdown
from wickline.session import checkpoint

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_WHITESPACE = r"\x20\x09-\x0D"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the quality rules, one row per input row. Words are split on ASCII whitespace."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = with_columns_no_pushdown(
        with_document_key(docs).drop("row"),
        words=F.array_remove(F.split(text, f"[{_WHITESPACE}]+"), ""),
        lines=F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
        ),
        marks=F.regexp_replace(text, r"[^!-@\[-`{-~]+", ""),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count_characters(F.col("marks"), "#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": bind_once(words, _count_repeated_words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_marks": F.length("marks"),
        "n_sentence_ends": _count_characters(F.col("marks"), ".!?"),
        "n_capitals": _count_characters(text, "A-Z"),
        "n_noisy_words": F.regexp_count(
            text, F.lit(rf"[#*$%&|<>!?](?<![^#*$%&|<>!?][!?])(?![^{_WHITESPACE}])")
        ),
    }
    return tokenized.select(
        *KEY,
        "doc_id",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )


def _count_characters(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. The sort is skipped when all n-gram hashes are distinct."""
    starts = indices(F.size(words) - (REPEAT_WINDOW - 1))

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_repeats(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (F.get(sorted_ngrams, i - 1).text == ngram.text) | (
                F.get(sorted_ngrams, i + 1).text == ngram.text
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered(repeats: Column) -> Column:
        return total(
            F.transform(
                repeats,
                lambda pos, i: F.least(
                    F.get(repeats, i + 1) - pos, F.lit(REPEAT_WINDOW)
                ),
            )
        )

    ngram_hashes = F.transform(starts, lambda start: F.xxhash64(*ngram_at(start)))
    ngrams = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *ngram_at(i)).alias("text"), i.alias("start")
        ),
    )
    may_repeat = bind_once(
        ngram_hashes, lambda hashes: F.size(F.array_distinct(hashes)) < F.size(hashes)
    )
    return F.when(
        may_repeat,
        bind_once(bind_once(F.sort_array(ngrams), find_repeats), count_covered),
    ).otherwise(0)


def vote(is_good: Column, is_bad: Column) -> Column:
    """Build a rule's vote column. The rule abstains when both conditions are false or null."""
    return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return rules over the :func:`text_statistics` columns, based on the heuristics of Rae et al. (2021)."""

    def vote_on_ratio(
        numerator: str, denominator: str, good_threshold: float, bad_threshold: float
    ) -> Column:
        ratio = F.try_divide(numerator, denominator)
        return vote(ratio <= good_threshold, ratio > bad_threshold)

    mean_word_length = F.try_divide("word_chars", "n_words")
    # Root type-token ratio (TTR), which is far less sensitive to text length than the plain ratio.
    root_ttr = F.when(
        F.col("n_words") >= 50, F.col("n_distinct_words") / F.sqrt("n_words")
    )
    sentence_end_ratio = F.when(
        F.col("n_words") >= 30, F.col("n_sentence_ends") / F.col("n_words")
    )
    return {
        "length": vote(F.col("n_words") >= 50, F.col("n_words") < 20),
        "word_length": vote(
            mean_word_length.between(3, 10), ~mean_word_length.between(2, 15)
        ),
        "symbols": vote_on_ratio("n_symbols", "n_words", 0.03, 0.1),
        "noisy_words": vote_on_ratio("n_noisy_words", "n_words", 0.05, 0.2),
        "non_letters": vote_on_ratio("n_marks", "word_chars", 0.1, 0.2),
        "capitals": vote_on_ratio("n_capitals", "word_chars", 0.15, 0.4),
        "sentences": vote(
            sentence_end_ratio.between(0.02, 0.3),
            ~sentence_end_ratio.between(0.005, 0.5),
        ),
        "duplicate_lines": vote_on_ratio("n_dup_lines", "n_lines", 0.1, 0.3),
        "repeated_passages": vote_on_ratio("n_repeat_words", "n_words", 0.05, 0.15),
        "vocabulary": vote(root_ttr >= 5, root_ttr < 3),
    }


def assess_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return :func:`text_statistics` plus the rules' ``votes``, the posterior probability ``quality`` and filter flags.

    Rule accuracies are estimated from their agreement over the whole corpus, without labels. ``base_failed`` flags
    texts that are too short or too repetitive, regardless of their votes. ``kept`` is true for the other texts whose
    ``quality`` is at least ``threshold``, so a text can pass even if an unreliable rule votes against it.

    A null or empty text has no words and fails. Texts are not truncated. Every input row, even with a null or duplicate
    id, yields one row and counts once in the estimate. Other columns are ignored. Empty input returns an empty result.
    """
    rules = rules or default_rules()
    votes = F.struct(*[rule.alias(name) for name, rule in rules.items()])
    with_votes = checkpoint(text_statistics(docs)).withColumn("votes", votes)
    model = fit_label_model(with_votes.select("votes.*"))
    words = F.col("n_words")
    base_failed = (words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * words
    )
    scored = with_votes.withColumns(
        {"quality": model.probability_good(F.col("votes")), "base_failed": base_failed}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def drop_low_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the input rows that pass :func:`assess_quality`, unchanged."""
    return drop_rejected(
        docs, assess_quality(docs, rules, threshold).filter(~F.col("kept"))
    )
