"""Tests for WARC round trips, interoperability and corruption handling. The corrupt archives are synthetic."""

import gzip
import hashlib
import io
import random

import pytest

from scorebook.llm import queries, statements
from scorebook.llm.warc import index_pages, read_archives, write_archives
from scorebook.llm.warc_format import encode_record, read_records
from tests.support import assert_matches_sql, sort_rows, collect_sorted_rows, table

PAGE_SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "é" * 499 + "x"


def record(block, **headers):
    return encode_record({"WARC-Type": "resource", **headers}, block)


def replace_in_gzip_member(member, old, new):
    return gzip.compress(gzip.decompress(member).replace(old, new))


def outcomes(*members):
    return [
        parsed.get("error") or parsed["payload"]
        for parsed in read_records(io.BytesIO(b"".join(members)))
    ]


def test_content_length_delimits_blocks_containing_warc_headers():
    embedded_header = b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    blocks = [
        b"",
        embedded_header,
        random.Random(0).randbytes(3_000_000),
        b"\0" * 99_999,
    ]
    members = list(map(record, blocks))
    assert outcomes(*members) == blocks
    parsed_records = list(
        read_records(io.BytesIO(b"".join(members)), with_payload=False)
    )
    assert [parsed["offset"] for parsed in parsed_records] == [
        sum(map(len, members[:index])) for index in range(4)
    ]
    assert [parsed["payload_digest"] for parsed in parsed_records] == [
        hashlib.sha1(block).hexdigest() for block in blocks
    ]


@pytest.mark.parametrize(
    ("member", "error"),
    [
        (
            replace_in_gzip_member(record(b"middle"), b"middle", b"muddle"),
            "block digest",
        ),
        (record(b"middle", **{"WARC-Payload-Digest": "sha256:00"}), "payload digest"),
        (record(b"middle", **{"WARC-Payload-Digest": "rot13:00"}), "unknown algorithm"),
        (
            replace_in_gzip_member(record(b"middle"), b"Length: 6", b"Length: 5"),
            "Content-Length",
        ),
        (
            replace_in_gzip_member(
                record(b"middle"), b"Length: 6", b"Length: 99999999999"
            ),
            "Content-Length",
        ),
        (
            replace_in_gzip_member(record(b"middle"), b"Length: 6", b"Length: -6"),
            "Content-Length",
        ),
        (gzip.compress(b"just text"), "not a WARC record"),
        (record(b"middle")[:-8] + bytes(8), "check"),
        (b"junk \x1f\x8b\x08 junk" * 3000, "header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_is_reported_once_and_reading_resumes(member, error):
    first, error_message, last = outcomes(record(b"first"), member, record(b"last"))
    assert (first, last) == (b"first", b"last") and error in error_message


def test_reads_complete_records_from_truncated_archive():
    assert outcomes(record(b"first"), record(b"last")[:-20]) == [
        b"first",
        "the archive ends within a record",
    ]


def test_reads_folded_headers_and_hex_digests():
    digest = hashlib.sha256(b"hi").hexdigest()
    header = f"WARC/1.0\r\nwarc-payload-digest:\r\n SHA-256:{digest}\r\nCONTENT-LENGTH: 2\r\n\r\n"
    assert outcomes(gzip.compress(header.encode() + b"hi\r\n\r\n")) == [b"hi"]


def test_pages_round_trip_with_deduplicated_payloads(spark, as_if_large, tmp_path):
    pages = [
        (1, "http://a/ü\r\nWARC-Type: x", LARGE),
        (7, None, LARGE),
        (7, None, LARGE),
        (None, "", LARGE),
    ]
    pages += [
        (2, "u", SMALL),
        (3, "u", SMALL),
        (4, "u", None),
        (5, "u", ""),
        (6, "u", "\0\r\n\r\n" * 3_500_000),
    ]
    pages_df = table(spark, PAGE_SCHEMA, pages).selectExpr(
        "*", "1 AS key", "2 AS payload"
    )
    archive_dir = tmp_path / "crawl 1"
    write_archives(pages_df, str(archive_dir), records_per_archive=2)

    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    revisits = {1: ("revisit", 7), None: ("revisit", 7)}
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *revisits.get(page_id, ("response", None)),
        )
        for page_id, payload in payloads
    ]
    records_df = read_archives(spark, str(archive_dir))
    assert collect_sorted_rows(
        index_pages(records_df).drop("archive", "offset")
    ) == sort_rows(expected)

    expected_payloads = sorted(
        (b"" if page_id in revisits else payload,) for page_id, payload in payloads
    )
    assert collect_sorted_rows(records_df, "payload") == expected_payloads
    assert (
        collect_sorted_rows(
            read_archives(spark, str(archive_dir), whole_file_bytes=0), "payload"
        )
        == expected_payloads
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n")
        == decompressed.count(b"\r\nWARC-Type: ")
        == len(pages)
    )


def test_corrupt_archive_yields_error_row_and_fails_indexing(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(record(b"first") + record(b"last")[:-20])
    records_df = read_archives(spark, str(tmp_path))
    assert collect_sorted_rows(records_df, "error") == [
        (None,),
        ("the archive ends within a record",),
    ]
    with pytest.raises(Exception, match="ends within a record"):
        index_pages(records_df)


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path / "none"))
    assert index_pages(read_archives(spark, str(tmp_path / "none"))).collect() == []


def test_query_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.archived_pages(spark, small_data),
        small_data,
        statements.ARCHIVED_PAGES_SQL,
    )
