import gzip
import io
import zlib
from pathlib import Path

import pytest

from tests.llm.corpus import to_multiset, add_conflicting_columns, read_table
from tests.support import SimulatedCrash
from wickline.llm import queries, warc
from wickline.llm.warc_records import decode_records, sha1_base32
from wickline.sources import files

# Synthetic test data, including a payload that resembles a WARC record and a URL that attempts header injection.
NESTED = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00\r"
LONG = "x" * 17_000_000
PAGES = [
    (5, "http://example.org/5", "<p>same</p>"),
    (3, "http://example.org/3\r\nWARC-Type: revisit", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (7, "", None),
    (8, "http://example.org/8", ""),
    (9, "http://example.org/9", NESTED),
    (9, "http://example.org/9", NESTED),
    (10, "http://example.org/10", LONG),
]


def round_trip_archive(spark, archive_dir, pages, **options):
    captures_df = spark.createDataFrame(
        pages, "page_id long, url string, payload string"
    )
    warc.write_archives(add_conflicting_columns(captures_df), archive_dir, **options)
    return warc.read_archives(spark, archive_dir)


def test_payloads_are_deduplicated_and_restored(spark, out):
    resolved = warc.resolve_revisits(
        round_trip_archive(spark, out, PAGES), with_payloads=True
    ).collect()
    assert to_multiset(
        (row.page_id, row.payload.decode()) for row in resolved
    ) == to_multiset((n, html or "") for n, _, html in PAGES)
    assert to_multiset(
        (row.page_id, row.refers_to) for row in resolved if row.record_type == "revisit"
    ) == to_multiset([(5, 3), (None, 3), (8, 7), (9, 9)])
    for row in resolved:
        assert (row.payload_digest, row.payload_bytes) == (
            sha1_base32(row.payload),
            len(row.payload),
        )
    assert len({row.record_id for row in resolved}) == len(PAGES)

    gzip_members = []
    for path in Path(out).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            gzip_members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    records = list(filter(None, gzip_members))
    assert (
        len(records) == len(PAGES)
        and sum(b"<p>same</p>" in record for record in records) == 1
    )
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )


def test_small_payloads_are_never_revisits(spark, out):
    records_df = round_trip_archive(spark, out, PAGES[:5], min_bytes=1)
    assert to_multiset(
        records_df.filter("record_type = 'revisit'").select("page_id")
    ) == to_multiset([(5,), (None,)])
    unresolved_df = warc.resolve_revisits(records_df.filter("page_id = 5"))
    assert to_multiset(
        unresolved_df.select("refers_to", "payload_bytes")
    ) == to_multiset([(None, None)])


def test_empty_input_returns_no_records(spark, out):
    assert warc.resolve_revisits(round_trip_archive(spark, out, [])).count() == 0


def test_corrupt_records_raise_value_error(spark, out):
    round_trip_archive(spark, out, PAGES[:1])
    record = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(out).glob("*.warc.gz")
    )
    for corrupt_record in (
        record.replace(b"same", b"sane"),
        record[:-8],
        record[:30],
        b"junk\n",
    ):
        with pytest.raises(ValueError):
            list(decode_records(io.BytesIO(corrupt_record)))


def test_report_covers_every_sample_page(spark, small):
    pages = [
        (page["page_id"], page["html"].encode()) for page in read_table(small, "pages")
    ]
    first_ids = {html: n for n, html in sorted(pages, reverse=True)}
    record_info = {
        n: ("response", None) if first_ids[html] == n else ("revisit", first_ids[html])
        for n, html in pages
    }
    expected = [(n, len(html), sha1_base32(html), *record_info[n]) for n, html in pages]
    assert to_multiset(queries.deduplicated_archives(spark, small)) == to_multiset(
        expected
    )
    assert sha1_base32(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


@pytest.mark.parametrize(("step", "allowed"), [("move", 0), ("move", 1), ("remove", 0)])
def test_interrupted_write_cannot_be_read_or_overwritten(
    spark, out, monkeypatch, step, allowed
):
    operation = getattr(files, step)
    completed_calls = []

    def call_or_crash(*args):
        if len(completed_calls) == allowed:
            raise SimulatedCrash("stopped by the test")
        completed_calls.append(operation(*args))

    monkeypatch.setattr(files, step, call_or_crash)
    with pytest.raises(SimulatedCrash):
        round_trip_archive(
            spark, f"{out}/crawl", [(n, None, f"page {n}") for n in range(100)]
        )
    for archive_dir in (out, f"{out}/crawl"):
        with pytest.raises(ValueError, match="unfinished"):
            warc.read_archives(spark, archive_dir)
    with pytest.raises(FileExistsError):
        round_trip_archive(spark, f"{out}/crawl", [])
