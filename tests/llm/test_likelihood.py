"""Tests for lattice probabilities against brute-force segmentation, and word counts against a Python reference."""

import math
import os
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scorebook.llm import queries
from scorebook.llm.corpus import in_fold, read_table
from scorebook.llm.lattice import PieceModel, load_pieces
from scorebook.llm.likelihood import fit_corpus_model, score_texts
from tests.llm.support import documents, make_edge_case_rows, generate_text, spaced
from tests.support import assert_same_rows, collect_sorted_rows

WEIGHTS = {
    b" ": 50,
    b"a": 40,
    b"b": 30,
    b" a": 20,
    b"ab": 25,
    b"ba": 10,
    b" aba": 5,
    "é".encode(): 8,
    b"ke": 1,
}
END = 0.01
needs_vocabulary = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def segmentations(data):
    """Yield every segmentation of a byte string into pieces, with its probability."""
    weights = {bytes([byte]): 1 for byte in range(256)} | WEIGHTS
    if not data:
        yield [], 1.0
    for piece in (
        data[:length] for length in range(1, len(data) + 1) if data[:length] in weights
    ):
        for suffix_pieces, prob in segmentations(data[len(piece) :]):
            yield [piece, *suffix_pieces], prob * weights[piece] / sum(
                weights.values()
            ) * (1 - END)


def reference_base_scores(train_rows, rows):
    counts = Counter(token for _, text in train_rows for token in [*spaced(text), None])
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*spaced(text), None]]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, score


def make_unigram_model(pieces):
    """Serialise (piece, score, piece type) tuples as a synthetic SentencePiece protobuf model."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    return b"".join(
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )
        for piece, score, piece_type in pieces
    )


def test_word_probability_sums_over_all_segmentations():
    words = ["abab", "a", "aébaba", "xyz", "babbaab"]
    counts = np.array([3, 1, 2, 1, 5])
    piece_model = PieceModel.of(WEIGHTS, END)
    paths = [list(segmentations(f" {word}".encode())) for word in words]
    word_probs = [sum(prob for _, prob in word_paths) for word_paths in paths]
    assert piece_model.word_log_probs(pa.array(words)) == pytest.approx(
        np.log(word_probs)
    )

    expected_counts = Counter()
    for word_paths, word_prob, count in zip(paths, word_probs, counts, strict=True):
        for path, prob in word_paths:
            expected_counts.update(
                {piece: path.count(piece) * count * prob / word_prob for piece in path}
            )
    actual = piece_model.expected_uses(pa.array(words), counts)
    assert sorted(actual[actual > 0]) == pytest.approx(sorted(expected_counts.values()))


def test_zero_training_passes_scores_with_initial_weights(spark):
    docs_df = documents(spark, [(1, "ABab \n aé a"), (2, None)])
    scores_df = score_texts(
        docs_df, fit_corpus_model(docs_df, PieceModel.of(WEIGHTS, END), passes=0)
    )
    word_probs = [
        sum(prob for _, prob in segmentations(word.encode()))
        for word in (" abab", " aé", " a")
    ]
    assert_same_rows(
        scores_df.select("doc_id", "score").collect(),
        [(1, math.log10(math.prod(word_probs) * END)), (2, -2.0)],
    )


def test_counts_are_exact_for_any_common_word_limit(spark, as_if_large):
    train_rows = [
        (seed, generate_text(seed, 60)) for seed in range(30)
    ] + make_edge_case_rows()[:5]
    rows = [*train_rows[:10], *make_edge_case_rows()]
    model = fit_corpus_model(documents(spark, train_rows), PieceModel.of(WEIGHTS))
    baseline, *other_results = (
        score_texts(documents(spark, rows), model, word_limit).collect()
        for word_limit in (0, 20, 10**6)
    )
    assert_same_rows(
        [row[:5] for row in baseline], reference_base_scores(train_rows, rows)
    )
    assert all(-math.inf < row.score < 0 for row in baseline)
    for result in other_results:
        assert_same_rows(result, baseline)


def test_handles_empty_tables(spark):
    model = fit_corpus_model(documents(spark, []), PieceModel.of(WEIGHTS, END))
    assert_same_rows(
        score_texts(documents(spark, [(1, "")]), model).collect(),
        [(1, 1, 0, 0, 0.0, -2.0)],
    )
    assert score_texts(documents(spark, []), model).collect() == []


def test_loads_unigram_scores_as_piece_log_weights(tmp_path):
    normal, unknown, control = 1, 2, 3
    valid_pieces = [
        (piece.decode().replace(" ", "\u2581"), math.log(weight / 500), normal)
        for piece, weight in WEIGHTS.items()
    ]
    ignored_pieces = [
        ("<unk>", 0.0, unknown),
        ("</s>", 0.0, control),
        ("Ab", -1.5, normal),
    ]
    (tmp_path / "pieces.model").write_bytes(
        make_unigram_model(ignored_pieces + valid_pieces)
    )
    words = pa.array(["abab", "aébaba", "xyz", "</s>"])
    actual = load_pieces(tmp_path / "pieces.model").word_log_probs(words)
    assert actual == pytest.approx(PieceModel.of(WEIGHTS).word_log_probs(words))


@needs_vocabulary
def test_loaded_vocabulary_is_normalised_and_scores_real_words_higher():
    piece_model = load_pieces()
    real_score, scrambled_score = piece_model.word_log_probs(
        pa.array(["information", "ntfroiamnio"])
    )
    assert (
        np.exp(piece_model.log_probs).sum() == pytest.approx(1)
        and real_score > scrambled_score + 10
    )


@needs_vocabulary
def test_each_training_pass_increases_held_out_likelihood():
    base_model, (words, counts) = (
        load_pieces(),
        pa.array(generate_text(1, 5000).split()).value_counts().flatten(),
    )
    one_pass_model = base_model.reweighted(
        base_model.expected_uses(words, counts.to_numpy()), 100
    )
    two_pass_model = base_model.reweighted(
        one_pass_model.expected_uses(words, counts.to_numpy()), 100
    )
    scores = [
        model.word_log_probs(pa.array(generate_text(2, 1000).split())).sum()
        for model in (base_model, one_pass_model, two_pass_model)
    ]
    assert scores == sorted(set(scores))


@needs_vocabulary
def test_query_excludes_held_out_fold_from_training(spark, tiny_data):
    docs_df = read_table(spark, tiny_data, "documents").select("doc_id", "text")
    actual_df = queries.text_likelihoods(spark, tiny_data).drop("held_out", "score")
    assert_same_rows(
        actual_df.collect(),
        reference_base_scores(
            collect_sorted_rows(docs_df.filter(~in_fold(1))),
            collect_sorted_rows(docs_df),
        ),
    )
