"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

import io
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CHUNK_BYTES = 8192
_BLANK_LINE = b"\r\n\r\n"


def format_records(
    headers: Mapping[str, str], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, adding continuation records if its block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield _format_record(headers, block)
        return
    origin_id = headers["WARC-Record-ID"]
    yield _format_record({**headers, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        is_last = start + segment_bytes >= len(block)
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(origin_id, number),
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers.get("WARC-Target-URI"),
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if is_last else None,
        }
        yield _format_record(continuation_headers, block[start : start + segment_bytes])


def record_id(scope: str, number: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{scope}#{number}').urn}>"


def _format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    head = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return b"".join([head.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block.

    Raises ValueError on a malformed record.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with a WARC version")
        headers = _parse_headers(stream)
        length = int(headers.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError("a record's block does not have its Content-Length")
        yield headers, block


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return headers


def http_response(payload: bytes | None, content_type: str) -> bytes:
    """Build a chunked HTTP response, or only its status line and headers if ``payload`` is None."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return head.encode()
    chunks = [
        payload[start : start + CHUNK_BYTES]
        for start in range(0, len(payload), CHUNK_BYTES)
    ]
    encoded_chunks = [b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]]
    return b"".join([head.encode(), *encoded_chunks])


def http_payload(message: bytes) -> bytes:
    """Return the body with chunked encoding removed. Raises ValueError on a malformed chunk."""
    stream = io.BytesIO(message)
    stream.readline()
    if (
        not _parse_headers(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        return stream.read()
    chunks = []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(min(size, len(message))))
        if len(chunks[-1]) != size or stream.readline().strip():
            raise ValueError("a chunk does not have its announced size")
    return b"".join(chunks)
