"""Serialise and parse WARC 1.1 (ISO 28500) response and revisit records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

# Extension field; other WARC readers ignore it.
_CAPTURE_FIELD = "WARC-Capture-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def format_record(capture: dict) -> bytes:
    """Serialise a capture as a revisit record if it has an `original`, otherwise as a response record."""
    original = capture["original"]
    block = (
        capture["http_headers"]
        + _BLANK_LINE
        + (b"" if original else capture["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_uri(capture["record"]),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _target_uri(capture["url"]),
        _CAPTURE_FIELD: capture["capture_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['digest']).decode()}",
        "WARC-Block-Digest": f"sha1:{_base32_sha1(block)}",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_uri(original["record"]),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_records(archive: bytes) -> Iterator[dict]:
    """Yield the response and revisit records of a plain or gzipped archive. Raises on corrupt input."""
    stream = (
        gzip.open(io.BytesIO(archive))
        if archive.startswith(_GZIP_MAGIC)
        else io.BytesIO(archive)
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip(" \t")
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"WARC record {fields.get('warc-record-id')} does not have its stated length"
            )
        if fields.get("warc-type") in ("response", "revisit"):
            yield _parse_record(fields, block)


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    capture_id = fields.get(_CAPTURE_FIELD.lower())
    http_headers, _, payload = block.partition(_BLANK_LINE)
    record = {
        "capture_id": None if capture_id is None else int(capture_id),
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "http_headers": http_headers,
        "original_record_id": fields.get("warc-refers-to"),
    }
    if record["record_type"] == "revisit":
        return record
    return record | {
        "payload_bytes": len(payload),
        "payload_digest": _base32_sha1(payload),
        "payload": payload,
    }


def _base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_uri(record_key: bytes) -> str:
    return f"<{uuid.UUID(bytes=record_key[:16], version=5).urn}>"


def _target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )
