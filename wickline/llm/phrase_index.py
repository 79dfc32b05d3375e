"""A positional inverted index of a corpus, stored as Parquet tables and queried with joins."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import integer_divide
from wickline.llm.rows import KEY, with_document_key
from wickline.operators.lookup import Lookup
from wickline.session import checkpoint

# Sentinel appended after a text's last word, so its position is the word count. Real words are never empty.
_END_TERM = ""
_POSITIONS_PER_BIN = 32


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def _ascii_lower(word: Column) -> Column:
    """Lower-case ASCII letters only. ``translate`` is slow, so it is only used for words with non-ASCII characters."""
    is_ascii = F.length(word) == F.octet_length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )


def index_words(text: Column) -> Column:
    """Tokenize text into terms: runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased."""
    return F.transform(_split_words(text), _ascii_lower)


class PositionalIndex:
    """Inverted index with one posting (``term``, document, ``position``) per word, plus a small ``summary`` table.

    The summary stores term frequencies and document lengths, so neither requires a scan of the postings.
    """

    def __init__(self, postings: DataFrame, summary: DataFrame) -> None:
        self.postings = postings
        self.summary = summary

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, terms: DataFrame | None = None
    ) -> PositionalIndex:
        """Index each document's full text into a new directory. If ``terms`` is given, only those terms are stored.

        A null text has no words. Rows with duplicate ids are distinguished by their text.
        """
        spark = docs.sparkSession
        words = F.concat(_split_words(F.col("text")), F.array(F.lit(_END_TERM)))
        exploded = with_document_key(docs).select(
            *KEY, "doc_id", F.posexplode(words).alias("position", "term")
        )
        postings = exploded.withColumn("term", _ascii_lower(F.col("term")))
        if terms is not None:
            vocabulary = checkpoint(
                terms.select("term")
                .union(spark.range(1).select(F.lit(_END_TERM)))
                .distinct()
            )
            salted = postings.withColumn("place", F.struct("_id", "position"))
            postings = (
                Lookup(vocabulary, ["term"])
                .join(salted, "place", "left_semi")
                .drop("place")
            )
        postings = _materialise(postings, f"{path}/postings")
        end_cols = [
            F.when(F.col("term") == _END_TERM, F.col(name)).alias(name)
            for name in (*KEY, "doc_id", "position")
        ]
        return cls(
            postings,
            _materialise(
                postings.groupBy("term", *end_cols).count(), f"{path}/summary"
            ),
        )

    def lengths(self) -> DataFrame:
        """Return the word count (``n_words``) of every indexed row."""
        ends = self.summary.filter(F.col("term") == _END_TERM).withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "count"))
        )
        return ends.select(
            *KEY, "doc_id", F.col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of each phrase, given as a unique ``phrase`` id and a non-empty array of ``terms``.

        A match is anchored at the phrase's rarest term, which determines its ``start``. Every other term must be within
        ``slop`` words of its expected position, and the match is ``exact`` if none is displaced. The two rarest terms'
        posting lists are intersected first; longer lists are filtered to the candidate documents before the shuffle.
        """
        plans = self._rarest_first(phrases)
        anchors = self._anchors(
            checkpoint(plans.select("lead_id", "lead.*").distinct()), slop
        )
        anchored = Lookup(plans.drop("lead"), ["lead_id"]).join(anchors, "_id")
        start = (F.col("anchor") - F.col("slots")[0].offset).alias("start")
        candidates = anchored.select(
            "phrase", *KEY, start, F.size("slots").alias("length"), F.inline("slots")
        )

        candidate_postings = Lookup(anchors.select(*KEY).distinct(), KEY).join(
            self.postings, how="left_semi"
        )
        expected = candidates.withColumn("expected", F.col("start") + F.col("offset"))
        joined = _proximity_join(
            expected,
            candidate_postings.select(*KEY, "term", "position"),
            [*KEY, "term"],
            slop,
        )
        exact_offset = F.when(F.col("position") == F.col("expected"), F.col("offset"))
        matches = joined.groupBy("phrase", *KEY, "start", "length").agg(
            (F.size(F.collect_set("offset")) == F.col("length")).alias("complete"),
            (F.size(F.collect_set(exact_offset)) == F.col("length")).alias("exact"),
        )
        return matches.filter("complete").drop("complete")

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Sort terms into ``slots``, rarest first, with the first two as ``lead``. Drop phrases with unknown terms."""
        slots = phrases.select("phrase", F.posexplode("terms").alias("offset", "term"))
        counts = self.summary.filter(F.col("term") != _END_TERM).select("term", "count")
        counts = Lookup(checkpoint(slots.select("term").distinct()), ["term"]).join(
            counts
        )
        slot = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term")
        sorted_slots = F.sort_array(F.collect_list(slot)).alias("slots")
        plans = (
            Lookup(checkpoint(counts), ["term"])
            .join(slots, "phrase", "left")
            .groupBy("phrase")
            .agg(sorted_slots)
        )
        first = F.col("slots")[0]
        second = F.coalesce(F.get("slots", 1), F.col("slots")[0])
        gap = (second.offset - first.offset).alias("gap")
        lead = F.struct(first.term.alias("first"), second.term.alias("second"), gap)
        return checkpoint(
            plans.filter(first["count"] > 0).withColumns(
                {"lead": lead, "lead_id": F.xxhash64(lead)}
            )
        )

    def _anchors(self, leads: DataFrame, slop: int) -> DataFrame:
        """Find where ``second`` occurs ``gap`` words after ``first``, within ``slop``. Many phrases share a lead."""
        terms = checkpoint(
            leads.select(F.explode(F.array("first", "second")).alias("term")).distinct()
        )
        lead_postings = checkpoint(
            Lookup(terms, ["term"]).join(self.postings.drop("doc_id"), "_id")
        )

        def get_postings(lead_terms: DataFrame) -> DataFrame:
            return Lookup(lead_terms, ["term"]).join(lead_postings, "_id")

        first = get_postings(
            leads.select("lead_id", "gap", F.col("first").alias("term"))
        )
        second = get_postings(leads.select("lead_id", F.col("second").alias("term")))
        anchor = F.col("position")
        expected = first.select(
            "lead_id",
            *KEY,
            anchor.alias("anchor"),
            (anchor + F.col("gap")).alias("expected"),
        )
        matches = _proximity_join(
            expected, second.drop("term"), ["lead_id", *KEY], slop
        )
        return checkpoint(matches.select("lead_id", *KEY, "anchor").distinct())


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _proximity_join(
    df: DataFrame, postings: DataFrame, join_keys: Sequence[str], slop: int
) -> DataFrame:
    """Join rows to the postings within ``slop`` of their ``expected`` position.

    Positions are binned to avoid a quadratic join when a word is repeated throughout a long text.
    """
    width = _POSITIONS_PER_BIN + 2 * slop
    low = F.col("expected") - slop
    high = F.col("expected") + slop
    probes = df.withColumn(
        "bin",
        F.explode(F.sequence(integer_divide(low, width), integer_divide(high, width))),
    )
    # Deduplicate positions: duplicate rows have duplicate postings, which would fan out in the join.
    bins = postings.groupBy(*join_keys, integer_divide("position", width).alias("bin"))
    binned = bins.agg(F.collect_set("position").alias("held"))
    in_range = F.filter("held", lambda position: position.between(low, high))
    return (
        probes.join(binned, [*join_keys, "bin"])
        .withColumn("position", F.explode(in_range))
        .drop("bin", "held")
    )
