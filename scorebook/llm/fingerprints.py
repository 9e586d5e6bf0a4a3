"""Document fingerprinting with content-defined chunking (FastCDC: Xia et al., USENIX ATC 2016).

A rolling gear hash over the last 16 bytes determines chunk boundaries, so an insertion only shifts nearby
boundaries. A fingerprint is the set of a text's chunk digests, and the total length of the chunks two texts share
measures how much of one is contained in the other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    lit,
    lpad,
    size,
    transform,
    try_divide,
)

from scorebook.llm.arrays import (
    to_list_array,
    deduplicate_segments,
    deterministic_random,
    hash_spans,
    make_text_udf,
    utf8_bytes,
)

_WINDOW_BYTES = 16
_GEAR_TABLE = deterministic_random(256, seed=1).astype(np.uint16)
# Each fingerprint entry packs the chunk length into these low bits and the digest into the remaining bits.
_LENGTH_MASK = 2**12 - 1


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. The cut-point probability is halved before ``normal`` and doubled after it.

    A larger factor would make sizes more uniform, but boundaries would take longer to realign after an edit.
    """

    shortest: int = 16
    normal: int = 32
    longest: int = 128

    def __post_init__(self) -> None:
        if (
            not _WINDOW_BYTES
            <= self.shortest
            <= self.normal
            <= self.longest
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"chunk sizes must ascend, from {_WINDOW_BYTES} to {_LENGTH_MASK} bytes"
            )


def fingerprint(
    text: Column | str, config: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return the full text's sorted, distinct chunk digests as a bigint array, which is empty for null or empty text."""

    def chunk_digests(texts: pa.Array) -> pa.Array:
        data, offsets = utf8_bytes(texts)
        starts = find_chunk_starts(data, offsets, config)
        lengths = np.diff(starts, append=len(data))
        entries = (
            hash_spans(data, starts, lengths).view(np.int64) & ~_LENGTH_MASK | lengths
        )
        return to_list_array(
            *deduplicate_segments(entries, np.diff(np.searchsorted(starts, offsets)))
        )

    return make_text_udf(chunk_digests, "array<bigint>", 2**22)(text)


def containment(inner: Column | str, outer: Column | str) -> Column:
    """Return the fraction of the bytes of ``inner`` that are in chunks shared with ``outer``.

    An empty fingerprint is contained only in another empty fingerprint.
    """

    def sum_chunk_bytes(chunks: Column | str) -> Column:
        return aggregate(
            chunks,
            lit(0).cast("bigint"),
            lambda acc, entry: acc + entry.bitwiseAND(_LENGTH_MASK),
        )

    ratio = try_divide(
        sum_chunk_bytes(array_intersect(inner, outer)), sum_chunk_bytes(inner)
    )
    return coalesce(ratio, (size(outer) == 0).cast("double"))


def fingerprint_to_hex(chunks: Column | str) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per chunk."""
    return array_join(transform(chunks, lambda entry: lpad(F.hex(entry), 16, "0")), "")


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash ``2 * previous + gear[byte]`` at each byte. Each pass doubles the window size."""
    hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << np.uint16(shift)
    return hashes


def find_chunk_starts(
    data: np.ndarray, offsets: np.ndarray, config: ChunkingConfig
) -> np.ndarray:
    """Return the sorted chunk start offsets of all texts. Each iteration advances every unfinished text by one chunk."""
    hashes = gear_hashes(data)
    sentinel = len(data) + config.longest
    cut_threshold = 2**16 // config.normal
    strict_cuts = np.append(np.flatnonzero(hashes < cut_threshold // 2) + 1, sentinel)
    loose_cuts = np.append(np.flatnonzero(hashes < cut_threshold * 2) + 1, sentinel)

    chunk_starts = [np.empty(0, np.int64)]
    starts = offsets[:-1]
    ends = offsets[1:]
    while (unfinished := starts < ends).any():
        starts = starts[unfinished]
        ends = ends[unfinished]
        chunk_starts.append(starts)
        next_strict = strict_cuts[strict_cuts.searchsorted(starts + config.shortest)]
        next_loose = loose_cuts[loose_cuts.searchsorted(starts + config.normal)]
        starts = np.minimum(
            np.minimum(next_strict, next_loose), starts + config.longest
        )
    return np.sort(np.concatenate(chunk_starts))
