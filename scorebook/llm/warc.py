"""Write web pages to WARC archives with payload deduplication, and read archives into a DataFrame."""

from __future__ import annotations

import itertools
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    length,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorebook.llm.arrays import SLICE_BYTES, Batches, map_arrow_partitions
from scorebook.llm.warc_format import encode_record, labelled_digest, read_records
from scorebook.sources.markers import Folder
from scorebook.sources.scratch import Staging, stage

REVISIT_BYTES = 1000
PAGE_ID_HEADER = "WARC-Page-ID"

_RECORD_SCHEMA = (
    "archive string, offset bigint, headers map<string, string>, "
    "payload_bytes bigint, payload_digest string, payload binary, error string"
)
_NAMED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "refers_to_record": "warc-refers-to",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"


def write_archives(
    pages: DataFrame,
    output_path: str,
    revisit_bytes: int = REVISIT_BYTES,
    captured_at: datetime | None = None,
    records_per_archive: int = 10_000,
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to ``*.warc.gz`` files in a new directory.

    The payload is the UTF-8 encoded html, or empty if null. Payloads of at least ``revisit_bytes`` are deduplicated:
    the page with the largest id becomes a response record and its duplicates become revisit records. Null ids rank
    lowest, and rows tied for the largest id are all responses. A null url is written as 'about:blank'. Other columns
    are ignored. Spark commits the files, so task retries do not duplicate records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_pages(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), 256):
                members = [
                    _encode_page(date, **page)
                    for page in batch.slice(start, 256).to_pylist()
                ]
                yield pa.record_batch(
                    {
                        "member": pa.array(
                            map(_strip_trailing_zero, members), pa.binary()
                        )
                    }
                )

    payload = coalesce("html", lit("")).cast("binary")
    content_hash = when(length(payload) >= revisit_bytes, unhex(sha2(payload, 256)))
    # Small payloads are not deduplicated. Use page_id as their join key to avoid skew from null keys.
    join_key = coalesce(content_hash, col("page_id").cast("string").cast("binary"))
    with Staging() as staging:
        large_pages = pages.select(
            content_hash.alias("key"), struct("page_id", "url").alias("page")
        ).where("key IS NOT NULL")
        payload_counts = large_pages.groupBy("key").agg(
            F.max("page").alias("original"), count("*").alias("pages")
        )
        originals = staging.stage(payload_counts.where("pages > 1").drop("pages"))
        joined_df = pages.select(
            "page_id", "url", payload.alias("payload"), join_key.alias("key")
        ).join(originals, "key", "left")
        members = map_arrow_partitions(
            joined_df.drop("key"), encode_pages, "member binary"
        ).select(col("member").cast("string"))
        members.write.option("maxRecordsPerFile", records_per_archive).text(
            output_path, "none", lineSep="\0"
        )

    output_dir = Folder(pages.sparkSession, output_path)
    for name in output_dir.glob("part-*.txt"):
        output_dir.rename(name, name.removesuffix(".txt") + ".warc.gz")


def read_archives(
    spark: SparkSession,
    input_path: str,
    with_payload: bool = True,
    whole_file_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Read all ``*.warc.gz`` files under a directory into one row per record, verifying declared digests.

    The columns are archive, offset, headers, payload_bytes, payload_digest, payload, error, record_type, record_id,
    url and refers_to_record. A corrupt byte range yields one row with an ``error``; later records are still read.
    Each file is read sequentially by one task. Spark loads files of up to ``whole_file_bytes`` into memory, and
    larger ones are streamed through Arrow's file systems.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_files(batches: Batches) -> Batches:
        files = itertools.chain.from_iterable(
            zip(batch["path"], batch["content"], strict=True) for batch in batches
        )
        for path, content in files:
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open(path.as_py())
            ) as stream:
                for records in _batch_records(read_records(stream, with_payload)):
                    yield pa.RecordBatch.from_pylist(
                        [{"archive": path.as_py(), **record} for record in records],
                        schema,
                    )

    files = spark.read.load(
        input_path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    is_small = col("length") <= whole_file_bytes
    files = (
        files.where(is_small)
        .select("path", "content")
        .unionByName(files.where(~is_small).select("path"), True)
    )
    records = map_arrow_partitions(files, read_files, _RECORD_SCHEMA)
    return records.withColumns(
        {column: col("headers")[name] for column, name in _NAMED_HEADERS.items()}
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Build a page index: page_id, payload_bytes, payload_digest, record_type, refers_to, archive, offset.

    A revisit gets the size, digest and page id of the response that it refers to, or nulls if that response is not
    in ``records``. A corrupt record fails the job, since a page would be missing.
    """
    corruption_error = raise_error(
        format_string("%s at byte %d: %s", "archive", "offset", "error")
    )
    page_id = when(
        col("error").isNull(), col("headers")[PAGE_ID_HEADER.lower()]
    ).otherwise(corruption_error)
    index = stage(
        records.withColumn("page_id", page_id.try_cast("bigint")).drop(
            "headers", "payload", "url", "error"
        )
    )

    payload_cols = ["payload_bytes", "payload_digest"]
    responses = index.where("record_type = 'response'")
    targets = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
    )
    targets = stage(targets.dropDuplicates(["refers_to_record"]))
    revisits = (
        index.where("record_type = 'revisit'")
        .drop(*payload_cols)
        .join(targets, "refers_to_record", "left")
    )
    return responses.unionByName(revisits, True).select(
        "page_id", *payload_cols, "record_type", "refers_to", "archive", "offset"
    )


def _encode_page(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = labelled_digest(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        PAGE_ID_HEADER: page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if original is None or original["page_id"] == page_id:
        return encode_record(headers, http_headers.encode() + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers | revisit_headers, http_headers.encode())


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _encode_uri(url: str | None) -> str:
    """Percent-encode a URL, which also prevents an embedded line break from terminating the header."""
    return quote(url or "about:blank", _URI_PUNCTUATION)


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip the gzip member's trailing zero byte, which Spark's text writer restores as the line separator.

    A member ends with the high byte of its uncompressed size, 0 below 16 MiB. If nonzero, an empty member is appended.
    """
    return (member if member[-1] == 0 else member + zlib.compress(b"", wbits=31))[:-1]


def _open(path: str) -> BinaryIO:
    fs, fs_path = FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), "/:@"))
    return fs.open_input_file(fs_path)


def _batch_records(records: Iterator[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += 1024 + len(record.get("payload") or b"")
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch
