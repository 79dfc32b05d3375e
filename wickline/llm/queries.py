"""Corpus jobs over a data directory. Each applies one operator to a full table and returns a row-level report.

Most reports contain counts and digests instead of text, so runs can be audited and compared without exposing or
copying the content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import (
    chat,
    credentials,
    decontamination,
    deduplication,
    negatives,
    packing,
    personal_data,
    quality,
    sanitisation,
    shuffling,
    similarity,
    tokens,
    toxicity,
    warc,
    whitening,
)
from wickline.llm.forest import LshForest
from wickline.llm.inputs import load
from wickline.llm.spans import format_spans, filter_spans_by_kind
from wickline.llm.vectors import (
    is_valid_vector,
    pad_vector,
    quantise_vector,
    get_max_dimension,
)
from wickline.operators.projection import with_columns_no_pushdown
from wickline.session import checkpoint, resolve_output_folder

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shards: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Write the documents in random order to shards with balanced row counts, and report each one's shard and slot."""
    folder = f"{resolve_output_folder(spark, out_dir)}/shards"
    sharded = shuffling.write_shards(
        load(spark, data_dir, "documents"), folder, shards, seed
    )
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, min_bytes: int = 0
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, and list the resulting records."""
    folder = f"{resolve_output_folder(spark, out_dir)}/archives"
    warc.write_archives(
        load(spark, data_dir, "pages").withColumnRenamed("html", "payload"),
        folder,
        min_bytes,
    )
    resolved = warc.resolve_revisits(warc.read_archives(spark, folder))
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    clusters = similarity.compute_similarity_clusters(
        load(spark, data_dir, "documents"), LshForest(shingle_words, threshold)
    )
    return clusters.select("doc_id", "class_id", "n_links", "best_similarity")


def duplicate_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 80
) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate component, and flag the one to keep."""
    lsh_config = deduplication.LshConfig(shingle_words, percent)
    groups = deduplication.find_duplicate_groups(
        load(spark, data_dir, "documents"), lsh_config
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return groups.select("doc_id", "n_shingles", "component_id", is_representative)


def benchmark_overlap(spark: SparkSession, data_dir: str, slop: int = 2) -> DataFrame:
    """Measure each document's benchmark contamination, and count the items it matches exactly or approximately."""
    docs = load(spark, data_dir, "documents")
    benchmark_items = load(spark, data_dir, "benchmark")
    return decontamination.measure_contamination(
        docs, benchmark_items, slop=slop
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def chat_digests(
    turns: DataFrame, budget: chat.TokenBudget = chat.TokenBudget()
) -> DataFrame:
    """Format conversations as windows, and hash the turns and loss text parsed back from those windows alone.

    SHA-256 does not support partial aggregation, so unlike formatting, this audit collects each conversation in one row.
    """
    text = F.col("text")
    new_turns = F.filter(
        chat.parse_turns(text), lambda _, index: index >= F.col("n_repeated")
    )
    parsed = with_columns_no_pushdown(
        chat.format_windows(turns, budget), turns=new_turns
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    targets = chat.extract_loss_texts(text, F.col("loss_spans"))
    content = F.struct(
        "first_turn",
        F.array_join(lines, "").alias("turns"),
        F.array_join(targets, "").alias("loss"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(content)).alias("windows"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )
    loss_text = F.array_join("windows.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("windows.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("windows").cast("long").alias("n_windows"),
    )


def chat_windows(
    spark: SparkSession,
    data_dir: str,
    window_tokens: int = 2_048,
    history_tokens: int = 512,
) -> DataFrame:
    """Format all conversations as training windows with their loss masks."""
    return chat.format_windows(
        load(spark, data_dir, "conversations"),
        chat.TokenBudget(window_tokens, history_tokens),
    )


def personal_data_spans(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Sanitise each document, and report the original spans of its personal data and of the terms that reveal it."""
    sanitised = sanitisation.sanitise(
        load(spark, data_dir, "documents"),
        sanitisation.SanitisationPolicy(threshold=threshold),
    )
    digest = F.sha2("text", 256).alias("sanitised_sha256")
    return sanitised.select(
        "doc_id", *_span_report_columns(*personal_data.KINDS), digest
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of each document's secrets and of the other parts of the same credentials."""
    scanned = credentials.scan_secrets(load(spark, data_dir, "documents"))
    n_credentials = F.size("credentials").cast("long").alias("n_credentials")
    return scanned.select(
        "doc_id", *_span_report_columns(*credentials.STRONG_KINDS), n_credentials
    )


def _span_report_columns(*base_kinds: str) -> list[Column]:
    """Build columns for the span count per base kind, a digest of those spans, and a formatted list of all spans."""
    spans = F.col("spans")
    counts = [
        F.size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = F.sha2(format_spans(filter_spans_by_kind(spans, *base_kinds)), 256)
    return [*counts, digest.alias("base_sha256"), format_spans(spans).alias("spans")]


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of documents whose labels are used for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout set."""
    return toxicity.fit_toxicity(
        docs, load(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = toxicity.TOXICITY_THRESHOLD
) -> DataFrame:
    """Train a toxicity model on two thirds of the labels, and score every document."""
    docs = load(spark, data_dir, "documents")
    predicted = (F.col("score") >= threshold).cast("int")
    scored = toxicity.with_toxicity_score(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return each document's main statistics, its probability of being high quality, and whether it is kept."""
    assessed = quality.assess_quality(
        load(spark, data_dir, "documents"), threshold=threshold
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def packing_layout(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 4_096,
    end_id: int = 1,
) -> DataFrame:
    """Return the training sequence and position of each document piece, with a checksum of its token ids."""
    pieces = tokens.tokenize_documents(
        docs,
        tokenizer_file or tokens.resolve_tokenizer_path(DEFAULT_TOKENIZER),
        capacity,
        end_id,
    )
    return packing.place_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = 4_096,
    end_id: int = 1,
) -> DataFrame:
    """Pack all documents into sequences using best-fit bin packing, and report each piece's placement."""
    return packing_layout(
        load(spark, data_dir, "documents"), tokenizer_file, capacity, end_id
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = 4_096,
    end_id: int = 1,
) -> DataFrame:
    """Pack all documents, and return each sequence's token ids and the pieces it contains."""
    tokenizer_file = tokenizer_file or tokens.resolve_tokenizer_path(DEFAULT_TOKENIZER)
    return packing.pack_documents(
        load(spark, data_dir, "documents"), tokenizer_file, capacity, end_id
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = 50
) -> DataFrame:
    """Mine (anchor, positive, hard negative) embedding triplets. Anchors have ids divisible by ``anchor_every``."""
    return negatives.mine_hard_negatives(
        load(spark, data_dir, "embeddings"), F.col("vec_id") % anchor_every == 0
    )


def whitening_report(
    embeddings: DataFrame, components: int = 16, scale: int = 64, shift: int = 1_000_000
) -> DataFrame:
    """Quantise valid vectors to integers offset by ``shift``, whiten them, and return a row per vector and component.

    The model is fitted on the ``n`` distinct quantised vectors, so duplicates do not bias the components.
    ``deviation`` is a vector's exact squared distance from their mean, times ``n`` squared, or null on 64-bit overflow.
    """
    valid = embeddings.filter(is_valid_vector("embedding"))
    quantised = F.transform(
        quantise_vector(
            pad_vector("embedding", get_max_dimension(valid, "embedding")), scale
        ),
        lambda x: x + shift,
    )
    rows = valid.select("vec_id", quantised.alias("embedding"))
    distinct_vectors = checkpoint(rows.select("embedding").distinct())
    vectors = whitening.VectorSet(distinct_vectors)
    model = whitening.fit_whitening(vectors, components)

    totals = (
        distinct_vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .collect()
    )
    sums = F.array(*[F.lit(total) for _, total in sorted(totals)]).cast("array<long>")
    n = F.lit(model.count).cast("long")
    diffs = F.zip_with(
        "embedding",
        sums,
        lambda value, total: F.try_subtract(F.try_multiply(n, value), total),
    )
    deviation = F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    whitened = with_columns_no_pushdown(
        whitening.with_whitened(rows, model), deviation=deviation
    )
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 16
) -> DataFrame:
    """Whiten all embeddings, and report each one's leading components with their explained variance ratios."""
    return whitening_report(load(spark, data_dir, "embeddings"), components)
