"""Encode and parse WARC records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b\x08", 31
_RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 2**14
# Longer headers are treated as corrupt, so that a malformed record cannot exhaust a task's memory.
_MAX_HEADER_BYTES = 2**24


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one valid WARC record."""


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding block length and digest headers and omitting None values."""
    headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + _RECORD_END,
        wbits=_GZIP_WINDOW,
    )


def read_records(stream: BinaryIO, with_payload: bool = True) -> Iterator[dict]:
    """Yield an archive's records in order, buffering one payload at a time, or none if ``with_payload`` is false.

    Each has ``offset``, ``headers`` keyed by lowercase name, ``payload_bytes``, ``payload_digest`` (hex SHA-1) and
    ``payload``. A corrupt byte range yields one ``offset`` and ``error``; reading resumes at the next valid record.
    Empty members are skipped.
    """
    source = _BufferedSource(stream)
    is_recovering = False
    while source.peek():
        offset = source.offset
        try:
            member = io.BufferedReader(_GzipMemberReader(source), _CHUNK_BYTES)
            if not member.peek():
                continue
            record = _read_record(member, with_payload)
        except (CorruptRecordError, zlib.error) as error:
            if not is_recovering:
                yield {"offset": offset, "error": str(error)}
            source.find_member(offset + 1)
            is_recovering = True
        else:
            yield {"offset": offset, **record}
            is_recovering = False


class _BufferedSource:
    """Compressed input stream with a one-chunk read-ahead buffer."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._ahead = b""
        self.offset = 0

    def peek(self) -> bytes:
        self._ahead = self._ahead or self._stream.read(_CHUNK_BYTES)
        return self._ahead

    def skip(self, count: int) -> None:
        self._ahead, self.offset = self._ahead[count:], self.offset + count

    def find_member(self, offset: int) -> None:
        self._stream.seek(offset)
        self._ahead, self.offset = b"", offset
        while (magic_index := self._ahead.find(_GZIP_MAGIC)) < 0 and (
            chunk := self._stream.read(_CHUNK_BYTES)
        ):
            self.skip(max(len(self._ahead) - len(_GZIP_MAGIC), 0))
            self._ahead += chunk
        self.skip(len(self._ahead) if magic_index < 0 else magic_index)


class _GzipMemberReader(io.RawIOBase):
    """Reader that lazily decompresses the next gzip member."""

    def __init__(self, source: _BufferedSource) -> None:
        self._source = source
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflater, content = self._inflater, b""
        while not content and not inflater.eof:
            if not (compressed := self._source.peek()):
                raise CorruptRecordError("the archive ends within a record")
            content = inflater.decompress(compressed, len(buffer))
            self._source.skip(
                len(compressed)
                - len(
                    inflater.unused_data if inflater.eof else inflater.unconsumed_tail
                )
            )
        buffer[: len(content)] = content
        return len(content)


def _read_record(member: BinaryIO, with_payload: bool) -> dict:
    if not member.readline(16).startswith(b"WARC/"):
        raise CorruptRecordError("not a WARC record")
    headers = _parse_headers(_read_head(member, _MAX_HEADER_BYTES))
    length = headers.get("content-length", "")
    if not (length.isdecimal() and len(length) < 20):
        raise CorruptRecordError("no valid Content-Length")

    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers = (
        _read_head(member, min(int(length), _MAX_HEADER_BYTES)) if is_http else b""
    )
    block_verifier = _DigestVerifier(
        "block", headers.get("warc-block-digest"), http_headers
    )
    # Revisit, truncated and segmented records lack the full payload, so its digest cannot be verified.
    is_partial = headers.get("warc-type") == "revisit" or headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    payload_verifier = _DigestVerifier(
        "payload", None if is_partial else headers.get("warc-payload-digest")
    )

    sha1, chunks = hashlib.sha1(), []
    size = remaining = int(length) - len(http_headers)
    while remaining and (chunk := member.read(min(remaining, 2**20))):
        remaining -= len(chunk)
        for digest in (sha1, block_verifier, payload_verifier):
            digest.update(chunk)
        if with_payload:
            chunks.append(chunk)
    if remaining or member.read(len(_RECORD_END) + 1) != _RECORD_END:
        raise CorruptRecordError("Content-Length does not match the block")
    block_verifier.verify()
    payload_verifier.verify()
    payload = b"".join(chunks) if with_payload else None
    return {
        "headers": headers,
        "payload_bytes": size,
        "payload_digest": sha1.hexdigest(),
        "payload": payload,
    }


def _read_head(member: BinaryIO, max_bytes: int) -> bytes:
    """Read header lines up to and including the first blank line, limited to ``max_bytes``."""
    raw_headers = bytearray()
    while line := member.readline(max_bytes - len(raw_headers)):
        raw_headers += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(raw_headers)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


class _DigestVerifier:
    """Verifies content against an optional expected digest, given as 'algorithm:value' in base32 or hex."""

    def __init__(
        self, part: str, expected_digest: str | None, content: bytes = b""
    ) -> None:
        algorithm, _, self._value = (expected_digest or "").lower().partition(":")
        algorithm = algorithm.replace("-", "")
        if expected_digest and algorithm not in (
            "md5",
            "sha1",
            "sha224",
            "sha256",
            "sha384",
            "sha512",
        ):
            raise CorruptRecordError(f"unknown algorithm in the {part} digest")
        self._part = part
        self._hash = hashlib.new(algorithm, content) if expected_digest else None

    def update(self, content: bytes) -> None:
        if self._hash:
            self._hash.update(content)

    def verify(self) -> None:
        if self._hash and self._value != self._hash.hexdigest():
            if self._value.rstrip("=") != base64.b32encode(
                self._hash.digest()
            ).decode().lower().rstrip("="):
                raise CorruptRecordError(f"the {self._part} digest does not match")
