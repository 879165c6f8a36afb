"""WARC archive reader and writer for web pages, with support for segmented records."""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.llm import warc_format
from stockmart.llm.tasks import (
    LowFootprintStaging,
    repartition_and_sort,
    map_partitions,
    utf8,
)
from stockmart.operators.skew import skew_join
from stockmart.sources.files import hadoop_path

SEGMENT_BYTES = 32 << 10
FILE_BYTES = 128 << 20
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A logical record read from an archive. Records with an ``error`` have no payload."""

    record_id: str | None = None
    record_type: str | None = None
    page_id: int | None = None
    url: str | None = None
    refers_to: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None
    segments: int = 0
    error: str | None = None


_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, refers_to bigint, "
    "payload_digest string, payload binary, segments int, error string"
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    segment_bytes: int = SEGMENT_BYTES,
    file_bytes: int = FILE_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Archive each row's ``html``, ``page_id`` and ``url`` in a directory that must not exist yet.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the smallest id are
    stored as responses and the rest as revisits. Null ids sort last, and duplicate rows are all
    written. Null html is treated as empty, null URLs are omitted, and spaces and control characters
    in URLs are percent-encoded. Other columns are ignored, and empty input gives an empty archive.

    Responses over ``segment_bytes`` are split into continuation records that may span files, so no
    file holds more than ``file_bytes`` of content blocks. Each record is a separate gzip member.
    """
    if not 0 < segment_bytes <= min(file_bytes, 8 << 20):
        raise ValueError(
            "segment_bytes must be positive, and at most file_bytes and 8 MiB"
        )
    pages_df = pages.select("page_id", "url", utf8("html").alias("payload"))
    pages_df = pages_df.withColumn("digest", F.sha2("payload", 256))
    originals_df = (
        pages_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    run_id = uuid.uuid4().hex
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode_partition(partition):
        for row_id, *page in partition:
            headers, block = _page_record(
                warc_format.record_id(run_id, row_id), date, *page
            )
            for record in warc_format.format_records(headers, block, segment_bytes):
                # A gzip member under 16 MiB ends in a zero byte. Strip it, as lineSep restores it.
                yield (zlib.compress(record, level=1, wbits=31)[:-1],)

    with LowFootprintStaging(pages.sparkSession) as staging:
        joined_df = skew_join(
            pages_df, staging.stage(originals_df), ["digest"], "left"
        ).selectExpr(
            "monotonically_increasing_id()",
            *pages_df.columns,
            "nullif(original, page_id)",
        )
        (
            map_partitions(joined_df, encode_partition, "member binary")
            .selectExpr("CAST(member AS string)")
            .write.option("maxRecordsPerFile", file_bytes // segment_bytes)
            .text(output_dir, compression="none", lineSep="\0")
        )
    _rename_archives(pages.sparkSession, output_dir)


def _page_record(
    record_id: str,
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_page_id: int | None,
) -> tuple[dict, bytes]:
    is_revisit = original_page_id is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Page-ID": page_id,
        "WARC-Refers-To-Page-ID": original_page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    block = warc_format.http_response(
        None if is_revisit else payload, "text/html; charset=utf-8"
    )
    return headers, block


def _rename_archives(spark: SparkSession, output_dir: str) -> None:
    root, fs = hadoop_path(spark, output_dir)
    for status in fs.listStatus(root):
        source_path = status.getPath().toString()
        if source_path.endswith(".txt"):
            target_path, _ = hadoop_path(
                spark, source_path.removesuffix(".txt") + ".warc.gz"
            )
            if not fs.rename(status.getPath(), target_path):
                raise OSError(f"could not name {source_path} as an archive")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives under ``path``, returning one ``Record`` per logical record.

    Segments are grouped by origin id across files, sorted by number and validated against the
    total length. For HTTP messages, the payload is the body with chunked encoding removed. A
    declared hex SHA-256 digest is verified. Revisit records have a digest but no payload. Corrupt
    or incomplete records are returned as rows with an ``error``.

    Each task holds one file at a time. Files are scanned twice so that only segments are shuffled.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    segments = map_partitions(
        files,
        _read_segments,
        "origin string, number int, headers map<string, string>, block binary",
    )
    reassembled = map_partitions(
        repartition_and_sort(segments, "origin"), _reassemble_segments, _RECORD_SCHEMA
    )
    return map_partitions(files, _read_unsegmented, _RECORD_SCHEMA).union(reassembled)


def _read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes] | Exception]:
    """Yield a file's records. On corrupt input, yield the exception and stop."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        yield from warc_format.parse_records(stream)
    except (ValueError, EOFError, OverflowError, gzip.BadGzipFile, zlib.error) as exc:
        yield exc


def _read_unsegmented(files: Iterable[tuple[str, bytes]]) -> Iterator[Record]:
    for path, content in files:
        for record in _read_records(content):
            if isinstance(record, Exception):
                yield Record(error=f"{path}: {record}")
            elif "warc-segment-number" not in record[0]:
                yield _decode_record(*record, segments=1)


def _read_segments(files: Iterable[tuple[str, bytes]]) -> Iterator[tuple]:
    for _, content in files:
        for record in _read_records(content):
            if not isinstance(record, Exception) and "warc-segment-number" in record[0]:
                headers, block = record
                origin_id = headers.get("warc-segment-origin-id") or headers.get(
                    "warc-record-id"
                )
                yield origin_id, _parse_int_header(
                    headers, "warc-segment-number"
                ) or 0, headers, block


def _reassemble_segments(segments: Iterable[tuple]) -> Iterator[Record]:
    for origin_id, group in groupby(segments, itemgetter(0)):
        parts = {number: (dict(headers), block) for _, number, headers, block in group}
        numbers = sorted(parts)
        headers = {**parts[numbers[0]][0], "warc-record-id": origin_id}
        total_length = _parse_int_header(
            parts[numbers[-1]][0], "warc-segment-total-length"
        )
        block = b"".join(parts[number][1] for number in numbers)
        if total_length is None or numbers != list(range(1, len(parts) + 1)):
            yield _record_from_headers(headers, len(parts))._replace(
                error="segments are missing"
            )
        elif total_length != len(block):
            yield _record_from_headers(headers, len(parts))._replace(
                error="the total length is wrong"
            )
        else:
            yield _decode_record(headers, block, len(parts))


def _record_from_headers(headers: dict[str, str], segments: int) -> Record:
    return Record(
        record_id=headers.get("warc-record-id"),
        record_type=headers.get("warc-type"),
        page_id=_parse_int_header(headers, "warc-page-id"),
        url=headers.get("warc-target-uri"),
        refers_to=_parse_int_header(headers, "warc-refers-to-page-id"),
        payload_digest=headers.get("warc-payload-digest"),
        segments=segments,
    )


def _decode_record(headers: dict[str, str], block: bytes, segments: int) -> Record:
    record = _record_from_headers(headers, segments)
    if record.record_type == "revisit":
        return record
    try:
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = warc_format.http_payload(block) if is_http else block
    except ValueError:
        return record._replace(error="the chunked framing is broken")
    digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    expected = record.payload_digest or ""
    if len(expected) == len(digest) and expected.lower() != digest:
        return record._replace(error="the payload does not have its digest")
    return record._replace(payload=payload)


def _parse_int_header(headers: dict[str, str], name: str) -> int | None:
    value = headers.get(name, "")
    return int(value) if re.fullmatch(r"-?[0-9]{1,19}", value) else None
