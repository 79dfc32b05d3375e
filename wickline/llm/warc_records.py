"""Encode and decode individual WARC/1.1 records (ISO 28500) on the executors."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import Any

# Standard profile URI for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(capture: Mapping[str, Any], date: str, content_type: str) -> bytes:
    """Encode a capture as a response record, or as a revisit record with no payload if ``original`` is set."""
    original = capture["original"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {capture['size']}\r\n\r\n".encode()
    if not original:
        block += capture["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": capture["uri"],
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['digest']).decode()}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["uri"],
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, b"\r\n\r\n"])


def decode_records(lines: Iterator[bytes]) -> Iterator[dict[str, Any]]:
    """Yield responses and revisits from the lines of complete archives. Raises on truncated or corrupt records."""
    for line in lines:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, but found {line[:40]!r}."
            )
        fields = _read_header_fields(lines)
        block = _read_block(lines, int(fields["content-length"]))
        if fields["warc-type"] in ("response", "revisit"):
            yield _parse_record(fields, block)


def _read_header_fields(lines: Iterator[bytes]) -> dict[str, str]:
    fields = {}
    for line in lines:
        if line.isspace():
            return fields
        name, _, value = line.partition(b":")
        fields[name.decode().lower()] = value.strip().decode(errors="replace")
    raise ValueError("The archive ends inside a record's header.")


def _read_block(lines: Iterator[bytes], length: int) -> bytes:
    parts, remaining_bytes = [], length
    for line in lines:
        parts.append(line[:remaining_bytes])
        remaining_bytes -= len(line)
        if remaining_bytes < 0:
            return b"".join(parts)
    raise ValueError("The archive ends inside a record's content.")


def _parse_record(fields: Mapping[str, str], block: bytes) -> dict[str, Any]:
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    payload = None
    if fields["warc-type"] == "response":
        payload = (
            block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
        )
        expected_digest = digest
        digest = sha1_base32(payload)
        if (
            algorithm == "sha1"
            and len(expected_digest) == len(digest)
            and expected_digest.upper() != digest
        ):
            raise ValueError(
                f"The payload of {fields['warc-record-id']} does not match its digest."
            )
    return {
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "payload_digest": digest.upper(),
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }
