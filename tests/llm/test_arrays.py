"""Tests for the ragged-array helpers and tokenizers against pure Python reference implementations."""

import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import arrays
from scorebook.llm.learning import minimise
from scorebook.llm.words import LetterWords, split_words
from tests.llm.support import spaced

sequences = st.lists(st.lists(st.integers(0, 3), max_size=6), max_size=6)


def flatten_with_lengths(lists):
    return np.array(list(itertools.chain(*lists)), np.int64), np.array(
        list(map(len, lists)), np.int64
    )


@settings(max_examples=100)
@given(sequences)
def test_reduce_deduplicate_and_runs_respect_segment_boundaries(lists):
    values, lengths = flatten_with_lengths(lists)
    assert arrays.reduce_segments(np.add, values, lengths).tolist() == list(
        map(sum, lists)
    )
    assert arrays.to_list_array(
        *arrays.deduplicate_segments(values, lengths)
    ).to_pylist() == [sorted(set(segment)) for segment in lists]
    _, run_lengths, run_counts = arrays.runs(values, lengths)
    expected = [
        [len(list(run)) for _, run in itertools.groupby(segment)] for segment in lists
    ]
    assert arrays.to_list_array(run_lengths, run_counts).to_pylist() == expected


@settings(max_examples=100)
@given(sequences)
def test_packed_recurrence_computes_prefix_sums_per_sequence(lists):
    values, lengths = flatten_with_lengths(lists)
    packed = arrays.Lanes(lengths)
    sums = packed.pack(values)
    for previous, current in packed.links:
        sums[current] += sums[previous]
    assert packed.unpack(sums).tolist() == [
        total for segment in lists for total in itertools.accumulate(segment)
    ]


@settings(max_examples=100)
@given(st.lists(st.text("ab\0", min_size=1, max_size=20), max_size=30))
def test_span_hashes_match_iff_spans_are_equal(words):
    data, offsets = arrays.utf8_bytes(pa.array(["cut off", *words, *words]).slice(1))
    hashes = arrays.hash_spans(data, offsets[:-1], np.diff(offsets)).tolist()
    assert (
        len(set(hashes))
        == len(set(words))
        == len(set(zip(hashes, words * 2, strict=True)))
    )


def test_slices_cover_all_texts_without_splitting_them():
    texts = ["a" * 500, None, "b" * 5000, "", "c" * 600, "d" * 700]
    chunks = list(arrays.slices(pa.array(texts), 1000))
    actual = {
        index: text
        for indices, chunk in chunks
        for index, text in zip(indices.tolist(), chunk.to_pylist(), strict=True)
    }
    assert len(chunks) > 1 and actual == {
        index: text or "" for index, text in enumerate(texts)
    }


@settings(max_examples=200)
@given(st.lists(st.text("aZÉ \t\n\x0b\x0c\r\x1c\x85 ", max_size=12), max_size=5))
def test_split_words_splits_on_ascii_whitespace_only(texts):
    assert arrays.to_list_array(
        *split_words(pa.array(texts, pa.large_string()))
    ).to_pylist() == list(map(spaced, texts))


def test_letter_words_keep_combining_marks_and_split_between_scripts():
    texts = ["😀 Déjà-vu, DÉJÀ 42x", "", "́ हिन्दी abcдом", "..."]
    words = LetterWords.of(pa.array(texts))
    spans = zip(arrays.segment_ids(words.counts), words.starts, words.ends, strict=True)
    actual = [texts[index][start:end] for index, start, end in spans]
    assert actual == ["Déjà", "vu", "DÉJÀ", "x", "हिन्दी", "abc", "дом"]
    assert words.types[0] == words.types[2] and len(words.type_starts) == 6


def test_minimise_converges_on_ill_conditioned_quadratic():
    scales = np.logspace(0, 3, 8)
    target = np.arange(8.0)
    solution = minimise(
        lambda x: (scales @ (x - target) ** 2, 2 * scales * (x - target)), 8, steps=300
    )
    assert np.allclose(solution, target, atol=0.01)
