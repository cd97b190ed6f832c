"""Streaming reader and writer for WARC 1.1, so that no record has to fit in memory."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

# Record table columns mapped to WARC header fields. The last three are extension fields that link
# a record to its source row and store the size of the payload that a revisit omits.
TEXT_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "captured_at": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
}
NUMBER_FIELDS = {
    "source_id": "Source-ID",
    "refers_to_source_id": "Refers-To-Source-ID",
    "payload_bytes": "Payload-Length",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAX_HEADER_BYTES = 16 << 20
_GZIP_WRAPPER = 16 + zlib.MAX_WBITS


class CorruptRecordError(ValueError):
    """Raised when a record is malformed, is truncated, or does not match its digest."""


def base32_digest(sha1: Any) -> str:
    """Return the current digest of `sha1` in base32, as used in WARC headers."""
    return base64.b32encode(sha1.digest()).decode()


def write_record(
    stream: BinaryIO, record: Mapping[str, Any], chunks: Iterable[bytes], level: int
) -> None:
    """Write a response or revisit as one gzip member, validating a response's size and digest."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WRAPPER)
    stream.write(compressor.compress(_build_record_headers(record)))
    sha1, size = hashlib.sha1(), 0
    for chunk in chunks:
        sha1.update(chunk)
        size += len(chunk)
        stream.write(compressor.compress(chunk))
    expected = (record["payload_bytes"], record["payload_digest"])
    if record["record_type"] != "revisit" and (size, base32_digest(sha1)) != expected:
        raise CorruptRecordError(
            f"The chunks of {record['record_id']} do not make up its payload."
        )
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _build_record_headers(record: Mapping[str, Any]) -> bytes:
    """Build the WARC header and the HTTP header that starts the record's content block."""
    http_fields = {
        "Content-Type": record["media_type"],
        "Content-Length": record["payload_bytes"],
    }
    http_header = _encode_header("HTTP/1.1 200 OK", http_fields)
    is_revisit = record["record_type"] == "revisit"
    warc_fields = {
        field: record[name] for name, field in (TEXT_FIELDS | NUMBER_FIELDS).items()
    } | {
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{record['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (0 if is_revisit else record["payload_bytes"]),
    }
    return _encode_header("WARC/1.1", warc_fields) + http_header


def _encode_header(first_line: str, fields: Mapping[str, Any]) -> bytes:
    """Serialize a header, percent-encoding control characters to prevent header injection."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped = [
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)
        for line in lines
    ]
    return "\r\n".join([first_line, *escaped, "", ""]).encode()


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    """Yield record table rows from an uncompressed WARC stream."""
    while version := stream.readline(len("WARC/1.1\r\n")):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise CorruptRecordError(
                f"Expected the start of a record, found {version!r}."
            )
        fields, _ = _read_header_fields(stream, _MAX_HEADER_BYTES)
        if not fields.get("content-length", "").isdigit():
            raise CorruptRecordError(
                f"Record {fields.get('warc-record-id')} has no length."
            )
        yield from _read_block(stream, fields, chunk_bytes)


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Return the fields up to a blank line, keyed by lowercase name, and the number of bytes read."""
    fields, bytes_read, name = {}, 0, None
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").strip(" \t\r\n")
        if not text:
            break
        if name and line.startswith((b" ", b"\t")):
            fields[name] += f" {text}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.lstrip(" \t")
    return fields, bytes_read


def _read_block(
    stream: BinaryIO, fields: Mapping[str, str], chunk_bytes: int
) -> Iterator[dict[str, Any]]:
    record = {name: fields.get(field.lower()) for name, field in TEXT_FIELDS.items()}
    for name, field in NUMBER_FIELDS.items():
        raw_value = fields.get(field.lower(), "")
        record[name] = int(raw_value) if raw_value.removeprefix("-").isdigit() else None
    size = int(fields["content-length"])
    media_type = fields.get("content-type", "")
    if media_type.startswith("application/http"):
        http_fields, header_size = _read_header_fields(
            stream, min(size, _MAX_HEADER_BYTES)
        )
        size = size - header_size
        media_type = http_fields.get("content-type")
    digest_match = re.fullmatch(
        "sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
    )
    record |= {
        "media_type": media_type or None,
        "payload_digest": digest_match and digest_match[1],
    }
    has_payload = record["record_type"] != "revisit"
    if has_payload:
        record["payload_bytes"] = size

    sha1 = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        read_size = min(chunk_bytes, size - start)
        data = stream.read(read_size)
        if len(data) < read_size:
            raise CorruptRecordError(f"Record {record['record_id']} is cut off.")
        sha1.update(data)
        is_last = start + read_size == size
        digest = base32_digest(sha1)
        if is_last and has_payload and record["payload_digest"] not in (None, digest):
            raise CorruptRecordError(
                f"Record {record['record_id']} does not match its digest."
            )
        yield dict(
            record, chunk_no=chunk_no, is_last=is_last, data=data, running_digest=digest
        )
