import random
import re

from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    format_spans,
    edge_case_documents,
    read_table,
    sha256,
    text,
)
from wickline.llm import credentials, queries

# All credentials and hosts in this file are fake test data.
FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUp0/Key" * 3 + "xyzzyxy"
PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def brute_force_spans(content):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, content or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_findings_match_brute_force(spark):
    fragments = ["token", "API_KEY", "apikey", "to\u212aen", "=", " : ", '"', " "]
    fragments += ["AKIA", "ABCD0123", "deadbeef", "\U0001f600", "\n"]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(fragments, k=30))) for n in range(2_000)
    ] + edge_case_documents()
    rows += [
        (None, f"{text(1, 30_000)} {FAKE_ACCESS_KEY_ID}"),
        *[(5_000, f"é {'c0ffee00' * 2} user=u " * 5_000)] * 2,
    ]
    results = credentials.scan_secrets(make_documents_df(spark, rows)).collect()
    strong_spans = [
        (
            row.doc_id,
            format_spans(
                (s.kind, s.start, s.end) for s in row.spans if s.kind in PATTERNS
            ),
        )
        for row in results
    ]
    assert to_multiset(strong_spans) == to_multiset(
        (doc_id, format_spans(brute_force_spans(content))) for doc_id, content in rows
    )


def test_weak_parts_are_redacted_only_with_a_complementary_part(spark):
    cases = {
        "user = ann\npassword = tiger\nhost: db.example.org": "#\n#\n#",
        f"\U0001f600 {FAKE_ACCESS_KEY_ID} and {FAKE_SECRET_KEY} é": "\U0001f600 # and # é",
        "see sql://ann:tiger@db.example.org/x": "see #/x",
        f'token = "{"0123abcd" * 3}" left': '#" left',
        f"pwd=tiger{' ' * 256}user=ann": f"#{' ' * 256}#",
        f"pwd=tiger{' ' * 257}user=ann": f"#{' ' * 257}#",
        "user = ann\n\npassword = tiger": None,
        "user = ann\n[other]\npassword = tiger": None,
        "user = ann at https://example.org": None,
        f"pwd=tiger {FAKE_SECRET_KEY}": None,
    }
    redacted_df = credentials.redact_secrets(
        make_documents_df(spark, [(1, case) for case in cases] + edge_case_documents()),
        placeholder="#",
    )
    assert to_multiset(redacted_df) == to_multiset(
        make_documents_df(
            spark,
            [(1, expected or case) for case, expected in cases.items()]
            + edge_case_documents(),
        )
    )


def test_links_secret_to_nearest_identifier_and_endpoint(spark):
    content = "user=far and user=near pwd=tiger host=a.example host=b.example"
    (credential,) = (
        credentials.scan_secrets(make_documents_df(spark, [(1, content)]))
        .first()
        .credentials
    )
    parts = [
        content[part.start : part.end]
        for part in (credential.identifier, credential.secret, credential.endpoint)
    ]
    assert parts == ["user=near", "pwd=tiger", "host=a.example"]


def test_redacts_all_weak_parts_in_scope_containing_a_credential(spark):
    content = (
        "user=far and user=near pwd=tiger host=a.example host=b.example\n\nuser=other"
    )
    (row,) = credentials.redact_secrets(
        make_documents_df(spark, [(1, content)]), placeholder="#"
    ).collect()
    assert row.text == "# and # # # #\n\nuser=other"


def test_links_nearest_identifier_at_any_distance(spark):
    rng = random.Random(0)
    content = "".join(
        rng.choice(["user=ann", "pwd=tiger"]) + " " * rng.choice([1, 300, 2_000])
        for _ in range(200)
    )
    users, secrets = (
        [match.span() for match in re.finditer(part, content)]
        for part in ("user=ann", "pwd=tiger")
    )
    expected = [
        (start, min(users, key=lambda user: max(user[0] - end, start - user[1]))[0])
        for start, end in secrets
    ]
    links_df = credentials.link_parts(
        credentials.find_parts(make_documents_df(spark, [(1, content)]))
    )
    assert to_multiset(
        links_df.filter("role = 'secret'").select("secret.start", "identifier.start")
    ) == to_multiset(expected)


def test_preserves_prose_and_redacts_across_long_config_block(spark):
    lines = "and so the lesson goes on\n" * 3_000
    urls = "see https://a.example and https://b.example"
    settings = "".join(
        f"# what the next setting is good for\nretries_{n} = yes\n" for n in range(500)
    )
    cases = {
        f"The key: practise daily.\n{lines}{urls}": None,
        f"The key: practise. The secret: patience, and {urls}": None,
        f"pwd=tiger\n{lines}{urls}": None,
        f"{lines}log in at https://a.example with password: t1ger today": f"{lines}log in at # with # today",
        f"user: ann\n{settings}password: tiger\n{settings}host: db.example": f"#\n{settings}#\n{settings}#",
    }
    redacted_df = credentials.redact_secrets(
        make_documents_df(spark, [(1, case) for case in cases]), placeholder="#"
    )
    assert to_multiset(redacted_df.select("text")) == to_multiset(
        (expected or case,) for case, expected in cases.items()
    )


def test_linked_spans_match_pairwise_comparison(spark):
    kinds = {
        "user=ann": "account",
        "pwd=tiger": "weak_secret",
        "host=a.example": "endpoint",
        FAKE_ACCESS_KEY_ID: "access",
    }
    sentences = [
        "so it is ",
        "it was a long and sunny day " * 2,
        "one word after another, and then some more " * 3,
    ]
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(600):
        content, scope, prose_offset, parts = "", 0, 0, []
        for fragment in rng.choices(
            [*kinds, *sentences, "x=1\n", "x=1\n\n", "x=1\n[next]\n"],
            k=rng.choice([4, 90]),
        ):
            if fragment in kinds:
                parts.append(
                    (
                        (kinds[fragment], len(content), len(content + fragment)),
                        fragment == "pwd=tiger",
                        scope,
                        prose_offset,
                    )
                )
            content += f"{fragment} " if fragment in kinds else fragment
            scope, prose_offset = scope + (
                fragment.count("\n") > 1
            ), prose_offset + len(fragment) * (fragment in sentences)
        expected_spans = [
            span
            for span, is_secret, scope, prose_offset in parts
            if span[0] == "access"
            or any(
                other[1:3] == (not is_secret, scope)
                and abs(other[3] - prose_offset) <= 120
                for other in parts
            )
        ]
        rows.append((doc_id, content))
        expected.append((doc_id, format_spans(expected_spans)))
    results = credentials.scan_secrets(make_documents_df(spark, rows)).collect()
    assert to_multiset(
        (row.doc_id, format_spans((s.kind, s.start, s.end) for s in row.spans))
        for row in results
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert credentials.scan_secrets(make_documents_df(spark, [])).count() == 0


def test_sample_dataset_matches_brute_force(spark, medium):
    doc_spans = [
        (doc["doc_id"], brute_force_spans(doc["text"]))
        for doc in read_table(medium, "documents")
    ]
    expected = [
        (
            doc_id,
            *[sum(span[0] == kind for span in spans) for kind in PATTERNS],
            sha256(format_spans(spans)),
            format_spans(spans),
        )
        for doc_id, spans in doc_spans
    ]
    assert to_multiset(
        queries.secret_spans(spark, medium).drop("n_credentials")
    ) == to_multiset(expected)
