"""Secret detection and redaction, including credentials made up of several parts.

Strong findings are always reported. Weak candidates, such as a user name, a host or a short password, are common and
harmless in isolation, so they are reported only when linked to a complementary part: a secret to an identifier or an
endpoint, or vice versa. Linked parts must share a scope (a block of text delimited by blank lines or ``[section]``
headers) and have little prose between them. Settings and their comments do not count as prose, so parts in a
configuration block can link at any distance, while parts in running text link only to nearby ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions import all_of
from wickline.functions.numbers import integer_divide
from wickline.llm.arrays import bind_once, prefix_scan
from wickline.llm.rows import KEY, with_document_key
from wickline.llm.spans import SPAN_SCHEMA, find_spans, empty_spans, replace_spans, span
from wickline.operators.lookup import Lookup
from wickline.operators.projection import with_columns_no_pushdown
from wickline.session import checkpoint

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
PLACEHOLDER = "[REDACTED]"

# Maximum number of prose characters between two linked parts.
MAX_PROSE_DISTANCE = 120


class PartRule(NamedTuple):
    """Detection rule for one kind of finding. A ``pattern`` match counts only if it also contains a ``test`` match.

    ``hints`` is a substring prefilter: a text containing none of them has no reportable match and is skipped.
    """

    role: str
    is_weak: bool
    pattern: str
    test: str = ""
    hints: tuple[str, ...] = ("",)


_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_WORD_START = r"(?i)(?<![a-z0-9])"
# After a colon, a plain word that ends a sentence or is followed by another word is not treated as a value.
_NOT_A_PHRASE = (
    r"(?!:\x20*+\p{L}++(?:[.!?]++(?!\S)|[,;]?\x20++\p{L}++(?![\w-]*+\x20*+[:=])))"
)

# Detection rules by kind. Their order breaks ties between findings with the same start offset.
PART_RULES = {
    "assign": PartRule(
        SECRET,
        is_weak=False,
        pattern=rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}[A-Za-z0-9+/_.=-]+",
        test=rf"\A[A-Za-z_]+{_ASSIGNMENT}[A-Za-z0-9+/_.=-]{{12}}",
        hints=(":", "="),
    ),
    "access": PartRule(
        IDENTIFIER, is_weak=False, pattern=r"AKIA[A-Z0-9]{14,}", hints=("AKIA",)
    ),
    "hex": PartRule(SECRET, is_weak=False, pattern=r"[0-9a-f]{16,}"),
    "weak_secret": PartRule(
        SECRET,
        is_weak=True,
        pattern=rf"{_WORD_START}(?:pass(?:word|wd)?|pwd|secret|token|(?:api)?key)"
        rf"""{_NOT_A_PHRASE}{_ASSIGNMENT}[^\s"',;]{{4,}}""",
        hints=(":", "="),
    ),
    "random_key": PartRule(
        SECRET,
        is_weak=True,
        pattern=r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}",
        test=r"\A(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])",
        hints=(":", "=", "AKIA"),
    ),
    "url_password": PartRule(
        SECRET, is_weak=True, pattern=r"://[^\s/:@]++:[^\s/@]++@", hints=("://",)
    ),
    "account": PartRule(
        IDENTIFIER,
        is_weak=True,
        pattern=rf"{_WORD_START}(?:(?:user|account)(?:_?name|_?id)?|uid|login|(?:client|key)_?id){_ASSIGNMENT}[\w.@-]+",
    ),
    "endpoint": PartRule(
        ENDPOINT,
        is_weak=True,
        pattern=rf"{_WORD_START}(?:[a-z][a-z0-9+]{{1,15}}://(?:[^\s/@]++@)?"
        rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?:[a-z]{{2,16}}://)?)[a-z0-9.-]+(?::[0-9]{{1,5}})?",
    ),
}
STRONG_KINDS = tuple(kind for kind, rule in PART_RULES.items() if not rule.is_weak)

_PARTS_PER_BIN = 16
_BREAK, _PROSE = "break", "prose"
_SCOPE_BREAK = r"\n(?=[\x20\t]*+(?:\r?\n|\[[^\]\n]{1,80}\][\x20\t]*+\r?\n))"
# Prose is three or more consecutive plain words. Comments are also matched so that their words are skipped.
_COMMENT_OR_PROSE = (
    r"(?<!\S)(?:(?:#|//|;)[^\n]*+|(?:\p{L}[\p{L}\p{M}'’-]*+[,.;!?]*+\s++(?![:=])){3,}+)"
)
_SPAN_SCHEMA = "struct<start: int, end: int, kind: string>"
_CREDENTIALS_SCHEMA = f"array<struct<{SECRET}: {_SPAN_SCHEMA}, {IDENTIFIER}: {_SPAN_SCHEMA}, {ENDPOINT}: {_SPAN_SCHEMA}>>"


def find_parts(docs: DataFrame) -> DataFrame:
    """Return one row per finding or weak candidate, with its ``kind``, ``role``, ``start``, ``end`` and ``scope``.

    ``prose`` is the number of prose characters before the part, and ``number`` is its index among the text's parts.
    Only texts with a potential secret are searched for weak identifiers and endpoints. The matched text is not
    included in the output.
    """
    text = F.col("text")

    def match_kinds(kinds: list[str]) -> list[Column]:
        return [_match_spans(text, kind) for kind in kinds]

    def prose_length(item: Column) -> Column:
        return F.when(
            (item.kind == _PROSE) & item.value.rlike(r"\A\p{L}"), item.end - item.start
        ).otherwise(0)

    def annotate_parts(sorted_spans: Column) -> Column:
        scopes = prefix_scan(
            F.transform(sorted_spans, lambda item: (item.kind == _BREAK).cast("int"))
        )
        zipped = F.arrays_zip(
            sorted_spans, scopes, prefix_scan(F.transform(sorted_spans, prose_length))
        )
        annotated = zipped.cast(
            f"array<struct<part: {SPAN_SCHEMA}, scope: int, prose: int>>"
        )
        return F.filter(annotated, lambda item: item.part.kind.isin(*PART_RULES))

    def with_context(spans: Column) -> Column:
        markers = F.concat(
            find_spans(text, _BREAK, _SCOPE_BREAK),
            find_spans(text, _PROSE, _COMMENT_OR_PROSE),
        )
        return bind_once(
            F.sort_array(
                F.when(F.size(spans) > 1, F.concat(spans, markers)).otherwise(spans)
            ),
            annotate_parts,
        )

    primary_kinds = [
        kind
        for kind, rule in PART_RULES.items()
        if rule.role == SECRET or not rule.is_weak
    ]
    secondary_spans = match_kinds(
        [kind for kind in PART_RULES if kind not in primary_kinds]
    )
    all_parts = bind_once(
        F.concat(*match_kinds(primary_kinds)),
        lambda spans: F.when(
            F.size(spans) > 0,
            bind_once(F.concat(spans, *secondary_spans), with_context),
        ),
    )
    exploded = with_document_key(docs).select(
        *KEY, "doc_id", F.posexplode(all_parts).alias("number", "item")
    )
    part_columns = [
        f"item.{name}"
        for name in ("part.start", "part.end", "part.kind", "scope", "prose")
    ]
    parts = exploded.select(*KEY, "doc_id", *part_columns, "number")
    role_by_kind = F.create_map(
        *[
            F.lit(item)
            for kind, rule in PART_RULES.items()
            for item in (kind, rule.role)
        ]
    )
    return parts.distinct().withColumn("role", role_by_kind[F.col("kind")])


def link_parts(parts: DataFrame) -> DataFrame:
    """Return each linked ``part`` with its ``role`` and nearest linked ``secret``, ``identifier`` and ``endpoint``.

    The column for a part's own role holds the part itself. Ties in distance go to the earlier candidate.

    If any candidate is in range of a part, so is the closest preceding or following one. Each candidate therefore only
    needs to cover the interval between its two neighbours of the same role. The range join is binned, so a part is
    compared only with nearby candidates, regardless of how many the text contains.
    """
    number = F.col("number")
    scope_window = Window.partitionBy(*KEY, "scope")
    role_window = Window.partitionBy(*KEY, "scope", "role").orderBy(number)
    low = F.coalesce(F.lag(number).over(role_window), F.min(number).over(scope_window))
    high = F.coalesce(
        F.lead(number).over(role_window), F.max(number).over(scope_window)
    )
    part_span = F.struct("start", "end", "kind")
    candidate_struct = F.struct(
        part_span.alias("place"), "role", "prose", low.alias("low"), high.alias("high")
    )
    bins = F.explode(
        F.sequence(
            integer_divide("offer.low", _PARTS_PER_BIN),
            integer_divide("offer.high", _PARTS_PER_BIN),
        )
    )
    candidates = parts.select(
        *KEY, "scope", candidate_struct.alias("offer")
    ).withColumn("bin", bins)
    binned_parts = parts.withColumns(
        {"part": part_span, "bin": integer_divide(number, _PARTS_PER_BIN)}
    )

    part, candidate = F.col("part"), F.col("offer")
    is_complement = (F.col("role") == SECRET) != (candidate.role == SECRET)
    in_range = number.between(candidate.low, candidate.high) & (
        F.abs(candidate.prose - F.col("prose")) <= MAX_PROSE_DISTANCE
    )
    distance = F.greatest(
        candidate.place.start - part.end, part.start - candidate.place.end, F.lit(0)
    )

    def nearest_span(role: str) -> Column:
        nearest = F.min(
            F.when(
                candidate.role == role,
                F.struct(distance, candidate.place.alias("place")),
            )
        ).place
        return F.when(F.col("role") == role, part).otherwise(nearest).alias(role)

    links = binned_parts.join(candidates, [*KEY, "scope", "bin"]).filter(
        is_complement & in_range
    )
    return links.groupBy(*KEY, "doc_id", "part", "role").agg(
        *map(nearest_span, (SECRET, IDENTIFIER, ENDPOINT))
    )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of its strong findings and linked weak parts.

    Spans are sorted by start and kind. ``credentials`` lists each linked ``secret`` with its nearest ``identifier`` and
    ``endpoint``, one of which may be null. Texts are scanned in full, and null text is treated as empty. Each input row
    produces one output row based on its own text, even if its id is null or duplicated. Other columns are ignored.
    Empty input produces empty output.
    """
    return _with_scan_results(docs, PLACEHOLDER).select(
        "doc_id", "spans", "credentials"
    )


def redact_secrets(
    docs: DataFrame, placeholder: str = PLACEHOLDER, length_column: str | None = None
) -> DataFrame:
    """Replace the :func:`scan_secrets` findings in ``text`` with ``placeholder`` and update ``length_column``, if set.

    Rows without findings, including those with null text, are returned unchanged.
    """
    scanned = with_columns_no_pushdown(
        _with_scan_results(docs, placeholder),
        text=replace_spans(F.col("text"), F.col("spans")),
    )
    redacted = F.col("row").withField("text", F.col("text"))
    if length_column:
        redacted = redacted.withField(
            length_column, F.length("text").cast(docs.schema[length_column].dataType)
        )
    return scanned.select(
        F.when(F.size("spans") > 0, redacted).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def _match_spans(text: Column, kind: str) -> Column:
    rule = PART_RULES[kind]
    valid_spans = F.filter(
        find_spans(text, kind, rule.pattern), lambda match: match.value.rlike(rule.test)
    )
    return F.when(
        all_of(~text.contains(hint) for hint in rule.hints), empty_spans()
    ).otherwise(valid_spans)


def _with_scan_results(docs: DataFrame, placeholder: str) -> DataFrame:
    parts = checkpoint(find_parts(docs))
    credential = F.when(F.col("role") == SECRET, F.struct(SECRET, IDENTIFIER, ENDPOINT))
    linked_parts = link_parts(parts).select(
        *KEY, "part.*", credential.alias("credential")
    )
    strong_parts = parts.filter(F.col("kind").isin(*STRONG_KINDS)).select(
        *KEY, "start", "end", "kind"
    )

    finding = span(F.col("start"), F.col("end"), F.col("kind"), F.lit(placeholder))
    ranked = F.struct(
        "start",
        F.array_position(F.lit(list(PART_RULES)), F.col("kind")).alias("rank"),
        finding.alias("span"),
    )
    results = (
        strong_parts.unionByName(linked_parts, allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_set(ranked)).span.alias("spans"),
            F.sort_array(F.collect_list("credential")).alias("credentials"),
        )
    )
    joined = Lookup(checkpoint(results), KEY).join(with_document_key(docs), how="left")
    defaults = {
        "spans": empty_spans(),
        "credentials": F.array().cast(_CREDENTIALS_SCHEMA),
    }
    return joined.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )
