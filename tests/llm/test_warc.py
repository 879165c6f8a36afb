"""WARC read and write tests. All archives are synthetic, and some are deliberately corrupted."""

import gzip
import zlib

import pytest
from pyspark.errors import AnalysisException

from stockmart.llm import warc_format
from stockmart.llm.warc import read_warc, write_warc
from tests.llm.samples import to_multiset, generate_text, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def build_warc_segments(record_id: str, payload: bytes) -> list[bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2024-01-01T00:00:00Z",
        "Content-Type": "application/http;msgtype=response",
    }
    return [
        *warc_format.format_records(
            headers, warc_format.http_response(payload, "a/b"), 40
        )
    ]


def test_pages_round_trip_across_multiple_files(spark, tmp_path):
    duplicate_html = "é" * 50
    warc_like_html = "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00" * 9
    rows = [
        (5, "http://a.example/5", duplicate_html),
        (2, "http://a.example/2", duplicate_html),
        (2, "http://a.example/2", duplicate_html),
        (None, None, duplicate_html),
        (6, "http://a.example/x y\r\nInjected: 1", warc_like_html),
        (7, "", "s" * 99),
        (8, "u", "s" * 99),
        (9, "u", None),
        (-10, "u", generate_text(1, 20_000)),
    ]
    archive_dir = tmp_path / "archive"
    write_warc(
        table(spark, rows, PAGES_SCHEMA),
        str(archive_dir),
        segment_bytes=5000,
        file_bytes=50_000,
    )
    records_df = read_warc(spark, str(archive_dir))
    assert to_multiset(
        records_df["page_id", "url", "record_type", "refers_to", "payload", "error"]
    ) == to_multiset(
        [
            (5, "http://a.example/5", "revisit", 2, None, None),
            *[
                (
                    2,
                    "http://a.example/2",
                    "response",
                    None,
                    duplicate_html.encode(),
                    None,
                )
            ]
            * 2,
            (None, None, "revisit", 2, None, None),
            (
                6,
                "http://a.example/x%20y%0D%0AInjected:%201",
                *("response", None, warc_like_html.encode(), None),
            ),
            *[
                (page_id, url, "response", None, (html or "").encode(), None)
                for page_id, url, html in rows[5:]
            ],
        ]
    )
    file_contents = [file.read_bytes() for file in archive_dir.glob("*.warc.gz")]
    assert (
        sum(
            b"WARC-Type: continuation" in gzip.decompress(content)
            for content in file_contents
        )
        > 1
    )
    first_members = [
        zlib.decompressobj(wbits=31).decompress(content) for content in file_contents
    ]
    assert all(member.count(b"WARC-Record-ID") == 1 for member in first_members)


def test_reassembles_segments_in_order_and_reports_corruption(spark, tmp_path):
    payload = bytes(range(256)) * 2
    complete, no_middle, no_first, no_last, bad_length = (
        build_warc_segments(record_id, payload) for record_id in "abcde"
    )
    bad_length[-1] = bad_length[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    (tmp_path / "one.warc").write_bytes(
        b"".join(complete[::-2] + no_middle[:2] + no_middle[3:] + no_first[1:])
    )
    (tmp_path / "two.warc").write_bytes(
        b"".join(complete[:-1] + no_last[:-1] + bad_length)
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(complete[0])[:-20])

    records = {row.record_id: row for row in read_warc(spark, str(tmp_path)).collect()}
    assert (records["a"].payload, records["a"].segments) == (payload, len(complete))
    assert [records[record_id].error for record_id in "bcd"] == [
        "segments are missing"
    ] * 3
    assert records["e"].error == "the total length is wrong"
    assert "cut.warc.gz" in records[None].error


def test_tampered_payload_fails_digest_check(spark, tmp_path):
    write_warc(
        table(spark, [(1, "u", "honest")], PAGES_SCHEMA), str(tmp_path / "written")
    )
    content = b"".join(
        gzip.decompress(f.read_bytes()) for f in tmp_path.glob("written/*.warc.gz")
    )
    (tmp_path / "changed.warc").write_bytes(content.replace(b"honest", b"forged"))
    (record,) = read_warc(spark, str(tmp_path / "changed.warc")).collect()
    assert (record.payload, record.error) == (
        None,
        "the payload does not have its digest",
    )


def test_chunked_encoding_with_extensions_and_trailers():
    headers = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    body = b"A;x=y\r\n0123\r\n6789\r\n1\r\n!\r\n0\r\nTrailer: 1\r\n\r\n"
    assert warc_format.http_payload(headers + body) == b"0123\r\n6789!"
    assert warc_format.http_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body
    for malformed_body in (
        b"",
        b"5\r\nab",
        b"1\r\nab\r\n0\r\n\r\n",
        b"zz\r\n",
        b"-1\r\n",
    ):
        with pytest.raises(ValueError):
            warc_format.http_payload(headers + malformed_body)


def test_empty_input_writes_empty_archive_and_overwrite_raises(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    write_warc(table(spark, [], PAGES_SCHEMA), archive_dir)
    assert read_warc(spark, archive_dir).collect() == []
    with pytest.raises(AnalysisException):
        write_warc(table(spark, [], PAGES_SCHEMA), archive_dir)
