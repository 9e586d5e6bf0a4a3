"""Tests for content-defined chunking and fingerprint containment, checked against a byte-by-byte reference chunker."""

import itertools

import pyarrow as pa
import pytest

from scorebook.llm.arrays import deterministic_random, utf8_bytes
from scorebook.llm.fingerprints import (
    ChunkingConfig,
    fingerprint_to_hex,
    find_chunk_starts,
    containment,
    fingerprint,
)
from tests.llm.support import make_edge_case_rows, generate_text
from tests.support import table

GEAR = deterministic_random(256, seed=1).tolist()


def reference_chunks(text, config=ChunkingConfig()):
    chunks, chunk, rolling_hash = [], bytearray(), 0
    for byte in (text or "").encode():
        chunk.append(byte)
        rolling_hash = (2 * rolling_hash + GEAR[byte]) % 2**16
        threshold = (
            2**16 // config.normal * (2 if len(chunk) >= config.normal else 1 / 2)
        )
        if (
            len(chunk) == config.longest
            or len(chunk) >= config.shortest
            and rolling_hash < threshold
        ):
            chunks.append(bytes(chunk))
            chunk, rolling_hash = bytearray(), 0
    return chunks + [bytes(chunk)] * bool(chunk)


@pytest.mark.parametrize("sizes", [ChunkingConfig(), ChunkingConfig(64, 256, 1024)])
def test_chunk_boundaries_match_sequential_reference(sizes):
    texts = [text or "" for _, text in make_edge_case_rows()]
    lengths = [len(chunk) for text in texts for chunk in reference_chunks(text, sizes)]
    assert (
        find_chunk_starts(*utf8_bytes(pa.array(texts)), sizes).tolist()
        == [0, *itertools.accumulate(lengths)][:-1]
    )


def test_containment_is_fraction_of_bytes_in_shared_chunks(spark):
    text = generate_text(1, 900)
    other_text = generate_text(2, 900)
    pairs = [
        (text, f"shifted {text}"),
        (text, other_text + text + other_text),
        (text + other_text, text),
        (text, other_text),
    ]
    pairs += [
        (None, ""),
        ("", text),
        (text, None),
        *((edge_case, edge_case) for _, edge_case in make_edge_case_rows()),
    ]
    pairs_df = table(
        spark,
        "number int, a string, b string",
        [(index, *pair) for index, pair in enumerate(pairs)],
    )
    fingerprints_df = pairs_df.select(
        "number", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    actual = sorted(
        fingerprints_df.select(
            "number",
            containment("a", "b"),
            fingerprint_to_hex("a") == fingerprint_to_hex("b"),
        ).collect()
    )

    for (_, score, is_equal), (text_a, text_b) in zip(actual, pairs, strict=True):
        chunks_a = set(reference_chunks(text_a))
        chunks_b = set(reference_chunks(text_b))
        assert score == pytest.approx(
            sum(map(len, chunks_a & chunks_b)) / sum(map(len, chunks_a))
            if chunks_a
            else float(not chunks_b)
        )
        assert is_equal == ((text_a or "") == (text_b or ""))
    assert [score for _, score, _ in actual[:4]] == pytest.approx(
        [1, 1, 0.5, 0], abs=0.06
    )


def test_empty_input_returns_no_fingerprints(spark):
    assert table(spark, "text string", []).select(fingerprint("text")).collect() == []


def test_rejects_non_ascending_chunk_sizes():
    with pytest.raises(ValueError, match="ascend"):
        ChunkingConfig(64, 32, 128)
