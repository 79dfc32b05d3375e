import re

from tests.llm.corpus import (
    to_multiset,
    add_conflicting_columns,
    make_documents_df,
    edge_case_documents,
    prose,
    read_table,
    sha256,
    text,
)
from wickline.llm import queries
from wickline.llm.decontamination import measure_contamination, drop_contaminated
from wickline.llm.phrase_index import PositionalIndex

ITEM = prose(1, 20)
ITEMS = [
    (10, " ".join(ITEM)),
    (9, " ".join(ITEM[:14])),
    (9, " ".join(ITEM[:14])),
    (11, "Éclair, yes!"),
    (12, "la " * 13),
    (None, "nameless item"),
    (13, None),
    (14, "?!"),
]
DOCS = [
    (1, f"{text(2, 50)} {' '.join(ITEM).upper()}"),
    (2, f"{'; '.join(ITEM[3:16])} {text(3, 247)}"),
    (3, f"{' '.join(ITEM[3:16])} {text(3, 248)}"),
    (4, " ".join(ITEM[:12])),
    (5, "ÉCLAIR YES éclair yes nameless-item"),
    (6, "la " * 3_000),
    (6, "la " * 3_000),
    (7, " ".join([*ITEM[5:12], "inserted", *ITEM[12:]])),
    (None, f"{text(4, 30_000)} {' '.join(ITEM[7:])}"),
    *edge_case_documents(),
]


def tokenize_words(content):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), content or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(docs, items):
    ngram_index = {}
    for item_id, content in items:
        words = tokenize_words(content)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).update(
                [] if item_id is None else [str(item_id)]
            )
    for doc_id, content in docs:
        words = tokenize_words(content)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[words[start : start + length]]
        yield doc_id, len(words), len(hit_positions), tuple(sorted(item_ids)), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def make_benchmark_df(spark, items):
    return add_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def test_hits_match_brute_force_and_near_matches_are_reported_separately(spark):
    results = measure_contamination(
        make_documents_df(spark, DOCS), make_benchmark_df(spark, ITEMS), slop=1
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in results
    ]
    assert to_multiset(actual) == to_multiset(brute_force_contamination(DOCS, ITEMS))
    by_id = {row.doc_id: row for row in results}
    assert (
        by_id[1].item_ids == ["10", "9"]
        and by_id[2].contaminated
        and not by_id[3].contaminated
    )
    assert (by_id[7].item_ids, by_id[7].near_item_ids) == ([], ["10"])


def test_only_contaminated_rows_are_dropped(spark):
    clean_df = drop_contaminated(
        make_documents_df(spark, DOCS), make_benchmark_df(spark, ITEMS)
    )
    assert to_multiset(clean_df) == to_multiset(
        make_documents_df(spark, [doc for doc in DOCS if doc[0] not in (1, 2, 5, 6)])
    )


def test_full_index_supports_phrase_and_proximity_search(spark, out):
    docs_df = make_documents_df(
        spark,
        [
            (1, "the red fox, the red old fox"),
            (2, "the very old red fox"),
            (3, "the the red"),
        ],
    )
    index = PositionalIndex.build(docs_df, out)
    phrases_df = spark.createDataFrame(
        [(0, ["the", "red", "fox"]), (1, ["unheard"])],
        "phrase long, terms array<string>",
    )
    assert to_multiset(
        index.search(phrases_df, slop=1).select("_id", "start", "exact")
    ) == to_multiset([(1, 0, True), (1, 4, False)])
    contamination_df = measure_contamination(
        docs_df, make_benchmark_df(spark, [(1, "red fox")]), index=index
    )
    assert to_multiset(contamination_df.select("doc_id", "n_hit")) == to_multiset(
        [(1, 2), (2, 2), (3, 0)]
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        measure_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, ITEMS)
        ).count()
        == 0
    )
    contamination_df = measure_contamination(
        make_documents_df(spark, DOCS[:1]), make_benchmark_df(spark, [])
    )
    assert to_multiset(contamination_df.select("n_words", "n_hit")) == to_multiset(
        [(70, 0)]
    )


def test_sample_dataset_matches_brute_force(spark, medium):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_table(medium, "documents")]
    reference_rows = brute_force_contamination(
        docs,
        [(item["item_id"], item["text"]) for item in read_table(medium, "benchmark")],
    )
    expected = [
        (*fields, len(item_ids), sha256(",".join(item_ids)), is_contaminated)
        for *fields, item_ids, is_contaminated in reference_rows
    ]
    assert to_multiset(
        queries.benchmark_overlap(spark, medium).drop("n_near_items")
    ) == to_multiset(expected)
