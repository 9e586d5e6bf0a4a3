"""NumPy and Arrow helpers for ragged arrays: variable-length segments stored as one flat array plus lengths."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from scorebook.session import expose_package_to_workers

# Approximate amount of text a task processes at a time. Bounds memory use and keeps arrays in the CPU cache.
SLICE_BYTES = 2**20

Batches = Iterator[pa.RecordBatch]

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (row indices, whole texts) in length-sorted slices of about ``slice_bytes``. Nulls become empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = pc.binary_length(texts).to_numpy() + 16
    order = np.argsort(-sizes, kind="stable")
    for indices in np.split(
        order, np.flatnonzero(np.diff(start_offsets(sizes[order]) // slice_bytes)) + 1
    ):
        yield indices, texts.take(indices)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that calls ``func`` on each slice of texts. ``func`` must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        indices, results = zip(
            *(
                (indices, func(text_slice))
                for indices, text_slice in slices(texts, slice_bytes)
            ),
            strict=True,
        )
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(indices)))

    apply.__name__ = func.__name__
    expose_package_to_workers(SparkSession.active())
    return arrow_udf(apply, result_type)


def map_arrow_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    expose_package_to_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's start offset, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment."""
    return np.cumsum(lengths) - lengths


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``lengths[i]`` consecutive integers starting at ``starts[i]``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Reduce each segment along the last axis. Empty segments reduce to 0."""
    non_empty = lengths > 0
    result = np.zeros((*values.shape[:-1], len(lengths)), values.dtype)
    result[..., non_empty] = operation.reduceat(
        values, start_offsets(lengths)[non_empty], axis=-1
    )
    return result


def deduplicate_segments(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and the new segment lengths."""
    values = values.copy()
    starts = start_offsets(lengths)
    for start, length in zip(starts.tolist(), lengths.tolist(), strict=True):
        values[start : start + length].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[starts[lengths > 0]] = True
    return values[is_first], reduce_segments(np.add, is_first.astype(np.int64), lengths)


def runs(
    labels: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of equal labels within segments, returning run starts, run lengths and run counts per segment."""
    is_run_start = np.ones(len(labels), bool)
    is_run_start[1:] = labels[1:] != labels[:-1]
    is_run_start[start_offsets(lengths)[lengths > 0]] = True
    starts = np.flatnonzero(is_run_start)
    return (
        starts,
        np.diff(starts, append=len(labels)),
        np.diff(np.searchsorted(starts, np.cumsum(lengths)), prepend=0),
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and segment lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def deterministic_random(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers that are reproducible across machines and NumPy versions."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * _GOLDEN_RATIO
    )


def hash_spans(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each span of an array from its content alone. Spans must be non-empty."""
    padded = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    byte_lengths = lengths * values.itemsize
    block_counts = (byte_lengths + 7) // 8
    block_indices = concat_ranges(0, block_counts)
    blocks = uint64_windows[
        np.repeat(starts * values.itemsize, block_counts) + 8 * block_indices
    ]
    blocks[np.cumsum(block_counts) - 1] <<= (8 * (-byte_lengths & 7)).astype(np.uint64)
    blocks += (block_indices + 1).view(np.uint64) * _GOLDEN_RATIO
    return mix64(
        np.add.reduceat(mix64(blocks), start_offsets(block_counts))
        + byte_lengths.astype(np.uint64)
    )


class Lanes:
    """Time-major layout of sequences, so that a recurrence can be vectorised across all of them.

    ``links`` holds a (predecessor slice, current slice) pair for every time step after the first.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = start_offsets(batch_sizes)
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._places = step_offsets[concat_ranges(0, lengths)] + np.repeat(
            length_ranks, lengths
        )
        self._elements = np.empty_like(self._places)
        self._elements[self._places] = np.arange(len(self._places))
        self.links = [
            (slice(prev_start, prev_start + size), slice(start, start + size))
            for prev_start, start, size in zip(
                step_offsets[:-1].tolist(),
                step_offsets[1:].tolist(),
                batch_sizes[1:].tolist(),
                strict=True,
            )
        ]

    def pack(self, values: np.ndarray) -> np.ndarray:
        """Reorder the last axis from sequence-major to time-major order."""
        return values.take(self._elements, axis=-1)

    def unpack(self, values: np.ndarray) -> np.ndarray:
        """Undo :meth:`pack`."""
        return values.take(self._places, axis=-1)
