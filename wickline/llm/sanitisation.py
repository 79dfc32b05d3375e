"""Redaction of personal data and the terms that reveal it (based on Sánchez and Batet, 2016).

An entity that occurs in a fraction ``p`` of the corpus' texts has information content ``-log p``. The amount a term
reveals is its pointwise mutual information with the entity. The ratio of the two is the term's *disclosure*: 0 if they
are independent, and 1 if the term never occurs without the entity, such as a rare surname next to an address.

The probability of the entity given the term is a leave-one-out estimate from the *other* texts containing the term.
Otherwise any word unique to a text would appear to reveal all its entities. A single co-occurrence is never enough.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import bind_once
from wickline.llm.personal_data import canonical_value, personal_data
from wickline.llm.rows import KEY, with_document_key
from wickline.llm.spans import mask_spans, find_spans, empty_spans, replace_spans, span
from wickline.operators.lookup import Lookup
from wickline.operators.projection import with_columns_no_pushdown
from wickline.session import checkpoint

TERM = "term"

_WORD_CHARACTERS = r"a-z\p{L}\p{M}\p{N}"
_WORD = f"[{_WORD_CHARACTERS}]+"

# Number of lookup tables the job may broadcast. They share a single size limit.
_LOOKUPS = 12


def truncate(term: Column) -> Column:
    """Generalise a term to its first three characters plus a wildcard, which needs no taxonomy."""
    return F.concat(F.substring(term, 1, 3), F.lit("*"))


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for which entities are protected and how aggressively related terms are redacted.

    ``entities`` detects the protected spans in a text. All terms in that text co-occur with them. A term is redacted
    if its disclosure reaches ``threshold`` and it co-occurs with the entity in at least ``min_texts`` distinct texts.
    ``generalise`` maps a lower-case term to its generalisation.
    """

    entities: Callable[[Column], Column] = personal_data
    threshold: float = 0.9
    generalise: Callable[[Column], Column] = truncate
    removed: str = "[REMOVED]"
    min_texts: int = 2


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, sanitised ``text`` and ``spans`` (entities, then revealing terms by start offset).

    Each entity is replaced by its kind in brackets. A term that reveals an entity in a text is redacted throughout that
    text: it is generalised if the generalisation stays below the threshold, and removed otherwise. A span's ``value``
    is its replacement. Texts without entities are unchanged. Frequencies are computed over all texts, counting exact
    duplicates once.

    Null text is treated as empty. Each input row yields one output row based on its own text, even if its id is null or
    duplicated. An entity that occurs in every text carries no information to reveal. Other columns are ignored, and
    empty input produces empty output.
    """
    rows = with_document_key(docs).drop("row")
    annotated = with_columns_no_pushdown(
        rows, entities=policy.entities(F.col("text"))
    ).filter(F.size("entities") > 0)
    masked = with_columns_no_pushdown(
        annotated, rest=mask_spans(F.col("text"), F.col("entities"))
    )
    labels = F.transform("entities", _with_kind_placeholder).alias("labels")
    entity_hashes = F.transform(
        "entities", lambda found: F.xxhash64(canonical_value(found))
    ).alias("identities")
    masked_words = F.array_except(
        _distinct_words(F.col("text")), _distinct_words(F.col("rest"))
    ).alias("hidden")
    findings = checkpoint(
        masked.select(*KEY, "rest", labels, entity_hashes, masked_words)
    )

    revealing_terms = checkpoint(_find_revealing_terms(rows, findings, policy))
    affected = _lookup(
        revealing_terms.select("_version").distinct(), ["_version"]
    ).join(findings, "_id", "left_semi")
    replacements = _lookup(
        checkpoint(_build_replacements(affected, revealing_terms, policy)),
        ["_version", "value"],
    )
    words = affected.select(
        *KEY, F.inline(find_spans(F.col("rest"), TERM, _WORD))
    ).withColumn("value", F.lower("value"))
    term_span = span(F.col("start"), F.col("end"), TERM, F.col("replacement"))
    term_spans = replacements.join(words, "_id").select(*KEY, term_span.alias("term"))

    all_spans = term_spans.unionByName(
        findings.select(*KEY, "labels"), allowMissingColumns=True
    )
    spans = F.concat(
        F.first("labels", ignorenulls=True), F.sort_array(F.collect_set("term"))
    )
    redactions = _lookup(
        checkpoint(all_spans.groupBy(*KEY).agg(spans.alias("spans"))), KEY
    )
    joined = redactions.join(rows, how="left").withColumn(
        "spans", F.coalesce("spans", empty_spans())
    )
    return joined.select(
        "doc_id", replace_spans(F.col("text"), F.col("spans")).alias("text"), "spans"
    )


def _lookup(table: DataFrame, keys: list[str]) -> Lookup:
    return Lookup(table, keys, one_of=_LOOKUPS)


def _build_replacements(
    findings: DataFrame, revealing_terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """For each text, map every word (``value``) that reveals one of its entities to a ``replacement``."""
    words = findings.select(
        *KEY, F.explode(_distinct_words(F.col("rest"))).alias("value")
    )
    forms = words.withColumn("broader", policy.generalise(F.col("value")))
    forms = forms.select(
        "*", F.posexplode(F.array("value", "broader")).alias("level", "term")
    )
    revealing_forms = _lookup(revealing_terms, ["_version", "term"]).join(
        forms, "_id", "left_semi"
    )
    by_word = revealing_forms.groupBy("_version", "value", "broader")
    revealing_words = by_word.agg(
        F.min("level").alias("lowest"), F.max("level").alias("highest")
    ).filter("lowest = 0")
    replacement = F.coalesce(
        F.when(F.col("highest") == 0, F.col("broader")), F.lit(policy.removed)
    )
    return revealing_words.select("_version", "value", replacement.alias("replacement"))


def _find_revealing_terms(
    rows: DataFrame, findings: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """For each text, find every ``term`` whose disclosure of one of its entities reaches the threshold.

    Such a term must co-occur with the entity in at least two texts, so candidate generation can safely skip each
    entity's text with the most entity mentions. Only candidates found elsewhere are looked up in that text, which
    avoids a cross product of entities and terms on pages such as directories.
    """
    text_counts = checkpoint(rows.groupBy("_version").count())
    information = F.log(F.lit(text_counts.count()) / F.col("with_entity"))

    def is_revealing(joint_count: Column) -> Column:
        probability = F.when(
            joint_count >= policy.min_texts,
            F.try_divide(joint_count - 1, F.col("with_term") - 1),
        )
        return (
            F.try_divide(information + F.log(probability), information)
            >= policy.threshold
        )

    mentions = checkpoint(_repeated_mentions(findings))
    candidate_texts = _lookup(
        mentions.select("_version").distinct(), ["_version"]
    ).join(findings, "_id", "left_semi")
    text_terms = _with_generalised_terms(
        F.concat(_distinct_words(F.col("rest")), F.col("hidden")), policy
    )
    terms = checkpoint(
        candidate_texts.select(
            "_version", F.explode(text_terms).alias("term")
        ).distinct()
    )
    doc_frequencies = checkpoint(
        _term_counts(rows, text_counts, terms, policy).filter("with_term > 1")
    )
    terms_with_frequency = _lookup(doc_frequencies, ["term"]).join(terms, "_version")

    # Spread each text's terms across tasks. Prune pairs that would miss the threshold even if they always co-occurred.
    pairs = _lookup(mentions.filter("_version <> crowded"), ["_version"]).join(
        terms_with_frequency, "term"
    )
    pairs = pairs.filter(is_revealing(F.least("with_entity", "with_term")))
    pair_counts = pairs.groupBy(
        "entity", "crowded", "term", "with_entity", "with_term"
    ).agg(F.count("*").alias("elsewhere"))
    presence = terms.select(
        F.col("_version").alias("crowded"), "term", F.lit(1).alias("there")
    )
    pair_counts = (
        pair_counts.filter(is_revealing(F.col("elsewhere") + 1))
        .join(presence, ["crowded", "term"], "left")
        .fillna({"there": 0})
    )
    revealing_pairs = checkpoint(
        pair_counts.filter(is_revealing(F.col("elsewhere") + F.col("there")))
    )
    matches = _lookup(
        revealing_pairs.select("entity", "term"), ["entity", "term"]
    ).join(pairs, "_version", "left_semi")
    return (
        matches.select("_version", "term")
        .union(revealing_pairs.filter("there = 1").select("crowded", "term"))
        .distinct()
    )


def _repeated_mentions(findings: DataFrame) -> DataFrame:
    """Return a row per entity and text, for entities that occur in multiple texts.

    Each row has the entity's document frequency and its text with the most entity mentions (``crowded``). Entities that
    occur in exactly the same texts are revealed by the same terms, so they are merged into one ``entity``. A long list
    of addresses then costs no more than a single address.
    """
    exploded = findings.select(
        "_version",
        F.size("identities").alias("crowd"),
        F.explode("identities").alias("identity"),
    )
    mentions = exploded.distinct()
    entity_stats = mentions.groupBy("identity").agg(
        F.bit_xor("_version").alias("entity"),
        F.count("*").alias("with_entity"),
        F.max(F.struct("crowd", "_version"))["_version"].alias("crowded"),
    )
    repeated_entities = _lookup(
        checkpoint(entity_stats.filter("with_entity > 1")), ["identity"]
    )
    return (
        repeated_entities.join(mentions, "_version")
        .drop("identity", "crowd")
        .distinct()
    )


def _term_counts(
    rows: DataFrame,
    text_counts: DataFrame,
    terms: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Compute the document frequency of ``terms`` over all distinct texts, not just their source texts."""
    other_texts = _lookup(
        checkpoint(terms.select("_version").distinct()), ["_version"]
    ).join(rows, "_id", "left_anti")
    weighted = _lookup(text_counts.filter("count > 1"), ["_version"]).join(
        other_texts, "_id", "left"
    )
    words = F.array_distinct(F.split(F.lower("text"), f"[^{_WORD_CHARACTERS}]+"))
    weight = (1 / F.coalesce("count", F.lit(1))).alias("weight")
    occurrences = weighted.select(
        "_id", weight, F.explode(_with_generalised_terms(words, policy)).alias("term")
    )
    source_counts = checkpoint(terms.groupBy("term").agg(F.count("*").alias("weight")))
    other_weights = (
        _lookup(source_counts.select("term"), ["term"])
        .join(occurrences, "_id", "left_semi")
        .drop("_id")
    )
    return (
        other_weights.unionByName(source_counts)
        .groupBy("term")
        .agg(F.round(F.sum("weight")).alias("with_term"))
    )


def _with_kind_placeholder(found: Column) -> Column:
    return found.withField("value", F.format_string("[%s]", F.upper(found.kind)))


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(text, F.lit(_WORD), 0), lambda word: F.lower(word)
        )
    )


def _with_generalised_terms(words: Column, policy: SanitisationPolicy) -> Column:
    return bind_once(
        words,
        lambda terms: F.array_union(
            terms, F.transform(terms, lambda term: policy.generalise(term))
        ),
    )
