import math
import random
import re

from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    format_spans,
    edge_case_documents,
    read_table,
    sha256,
)
from tests.support import measure_row_metrics
from wickline.llm import queries
from wickline.llm.personal_data import KINDS, personal_data
from wickline.llm.sanitisation import sanitise

# All names, addresses and numbers in this file are synthetic test data.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def brute_force(content):
    matches = [
        (kind, match)
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], content or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def collect_spans(spark, texts):
    rows = (
        make_documents_df(spark, list(enumerate(texts)))
        .select("doc_id", personal_data(F.col("text")))
        .collect()
    )
    return [
        [(span.kind, span.start, span.end) for span in spans]
        for _, spans in sorted(rows)
    ]


def test_pii_spans_match_reference_regexes(spark):
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "25",
        "256",
        "0007",
        "(",
        "\U0001f600",
    ]
    fragments += ["b.c", "1.2", "4111 1111 1111 1111"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(3_000)] + [
        "a@b.c_d@e.f",
        "99999999999.1.1.1.1",
        "",
    ]
    expected = list(map(brute_force, texts))
    assert collect_spans(spark, texts) == expected
    assert {kind for spans in expected for kind, _, _ in spans} == set(KINDS)


def test_handles_long_character_runs_and_many_matches(spark):
    long_run_spans, email_spans = collect_spans(
        spark,
        ["a" * 500_000 + "@ " + "1 " * 200_000 + "7" * 300_000, "é a@b.c " * 40_000],
    )
    assert long_run_spans == [] and email_spans == [
        ("email", 8 * n + 2, 8 * n + 7) for n in range(40_000)
    ]


def test_generalises_or_removes_identifying_terms_and_keeps_common_terms(spark):
    clean_rows = [
        (n, f"please write to us at the quarry in hall {n}") for n in range(100, 160)
    ]
    pii_text = "\U0001f600 Please write to Zebulon Quarrington at zq@example.org in the hall, the quarry, Far ZEBULON"
    pii_rows = [
        (1, pii_text),
        (2, pii_text),
        (3, "to +1 555 0100 10.0.0.1 us"),
        (None, "us at zq@example.net"),
    ]
    pii_rows += [(4, "Zebulon Quarrington zq@example.org")]
    rows = clean_rows + pii_rows + edge_case_documents()
    result = sanitise(make_documents_df(spark, rows)).collect()
    redacted_text = "\U0001f600 Please write to [REMOVED] qua* at [EMAIL] in the hall, the quarry, Far [REMOVED]"
    changed = [
        (1, redacted_text),
        (2, redacted_text),
        (3, "to [PHONE] us"),
        (None, "us at [EMAIL]"),
    ]
    changed += [(4, "[REMOVED] qua* [EMAIL]")]
    unchanged = [
        (doc_id, content or "")
        for doc_id, content in clean_rows + edge_case_documents()
    ]
    assert to_multiset((row.doc_id, row.text) for row in result) == to_multiset(
        changed + unchanged
    )
    spans = next(row.spans for row in result if row.doc_id == 1)
    replaced = [pii_text[span.start : span.end] for span in spans]
    assert replaced == ["zq@example.org", "Zebulon", "Quarrington", "ZEBULON"]


def test_redacts_name_regardless_of_distance_from_email(spark):
    pii_rows = [
        (n, f"Zebulon {'and ' * (n if n < 2 else 100 + n)}zq@example.org")
        for n in range(10)
    ]
    clean_rows = [(100 + n, "and " * (n + 1)) for n in range(90)]
    redacted_rows = [
        (
            n,
            content.replace("Zebulon", "[REMOVED]").replace(
                "zq@example.org", "[EMAIL]"
            ),
        )
        for n, content in pii_rows
    ]
    assert to_multiset(
        sanitise(make_documents_df(spark, pii_rows + clean_rows)).select(
            "doc_id", "text"
        )
    ) == to_multiset(redacted_rows + clean_rows)


def test_identifying_terms_match_document_cooccurrence_reference(spark, medium):
    docs = read_table(medium, "documents")
    for i, doc in enumerate(docs[:400]):
        doc[
            "text"
        ] += f" Zebulon{math.isqrt(i)}" + f" zq{math.isqrt(i)}@example.org" * bool(
            i % 9
        )
    postings, entities, candidates = {}, {}, {}
    for content in {doc["text"] for doc in docs}:
        masked, entities[content] = content, set()
        for kind, start, end in brute_force(content):
            value = content[start:end].lower()
            masked = masked[:start] + " " * (end - start) + masked[end:]
            entities[content].add(
                (
                    kind,
                    re.sub("[^0-9]", "", value) if kind in ("card", "phone") else value,
                )
            )
        candidates[content], words = list(re.finditer(r"[^\W_]+", masked)), re.findall(
            r"[^\W_]+", content.lower()
        )
        for item in [*words, *entities[content]]:
            postings.setdefault(item, set()).add(content)

    def is_identifying(word, entity):
        cond_prob = (len(postings[word] & postings[entity]) - 1) / max(
            len(postings[word]) - 1, 1
        )
        return (
            cond_prob > 0
            and 1
            + math.log(cond_prob) / math.log(len(entities) / len(postings[entity]))
            >= 0.9
        )

    expected = [
        (doc["doc_id"], *match.span())
        for doc in docs
        for match in candidates[doc["text"]]
        if any(
            is_identifying(match[0].lower(), entity) for entity in entities[doc["text"]]
        )
    ]
    result_df = sanitise(
        make_documents_df(spark, [(doc["doc_id"], doc["text"]) for doc in docs])
    )
    terms_df = (
        result_df.select("doc_id", F.inline("spans"))
        .filter("kind = 'term'")
        .select("doc_id", "start", "end")
    )
    assert expected and to_multiset(terms_df) == to_multiset(expected)


def test_redacts_frequent_term_only_alongside_associated_entity(spark):
    associated_rows = [
        (n, f"dentist {'and ' * n}office dr@example.org") for n in range(10)
    ]
    unrelated_rows = [(100 + n, f"office {'and ' * n}") for n in range(90)]
    rows = [
        *associated_rows,
        *unrelated_rows,
        (500, "dentist office other@example.org"),
    ]
    texts = dict(
        sanitise(make_documents_df(spark, rows)).select("doc_id", "text").collect()
    )
    assert (texts[1], texts[500]) == (
        "[REMOVED] and office [EMAIL]",
        "dentist office [EMAIL]",
    )


def test_shuffle_size_scales_linearly_with_directory_page_entries(spark):
    def count_shuffled_rows(num_entries):
        entries = [f"Name{n} n{n}@example.org" for n in range(num_entries)]
        redacted = []
        mentions = [
            f"{entry} {word}"
            for entry in entries
            for word in ("writes", "asks", "replies")
        ]
        docs_df = make_documents_df(
            spark, list(enumerate(["\n".join(entries), *mentions]))
        )
        metrics = measure_row_metrics(
            spark,
            lambda: redacted.extend(sanitise(docs_df).filter("doc_id = 0").collect()),
        )
        assert set(redacted[0].text.splitlines()) == {"nam* [EMAIL]"}
        return metrics.shuffled

    assert count_shuffled_rows(4_000) < 6 * count_shuffled_rows(1_000) < 6 * 300_000


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents_df(spark, [])).count() == 0


def test_sample_report_matches_brute_force_and_clean_texts_are_unchanged(spark, medium):
    report = {
        row.doc_id: row for row in queries.personal_data_spans(spark, medium).collect()
    }
    for doc in read_table(medium, "documents"):
        spans, row = brute_force(doc["text"]), report.pop(doc["doc_id"])
        assert row[1:6] == (
            *[sum(span[0] == kind for span in spans) for kind in KINDS],
            sha256(format_spans(spans)),
        )
        assert row.spans.startswith(format_spans(spans)) and (
            row.sanitised_sha256 == sha256(doc["text"])
        ) == (not spans)
    assert not report
