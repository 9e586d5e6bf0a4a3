"""Language identification for mixed-language texts.

Each word's script determines its candidate languages, which are scored using character n-grams. Viterbi decoding
then labels the words of a text jointly, with a penalty for each language switch, so that a foreign sentence starts
a new span but a loanword does not. Prediction is one pass over the texts, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorebook.llm.arrays import (
    Lanes,
    to_list_array,
    to_struct_array,
    make_text_udf,
    concat_ranges,
    reduce_segments,
    runs,
)
from scorebook.llm.corpus import with_struct_fields
from scorebook.llm.learning import (
    count_features,
    log_likelihoods,
    stratified_sample,
    softmax,
)
from scorebook.llm.words import SCRIPT_RANGES, LetterWords

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 16
# A language is a candidate for the scripts that make up at least this share of its letters.
_MIN_SCRIPT_SHARE = 0.01
# Maximum log-likelihood penalty, in nats, that a single word can apply to a candidate language.
_WORD_EVIDENCE = 5.0


@dataclass(frozen=True)
class LanguageModel:
    """Candidate scripts and hashed character n-gram weights for each language."""

    languages: list[str]
    candidates: np.ndarray
    weights: np.ndarray


def fit_languages(
    examples: DataFrame, label_col: str = "lang", texts_per_language: int = 5000
) -> LanguageModel:
    """Fit a model on about ``texts_per_language`` full texts per language. With no examples, it predicts ``und``."""
    languages, _, sample = stratified_sample(examples, label_col, texts_per_language)
    languages = languages or [UNDETERMINED]
    num_scripts = len(SCRIPT_RANGES)

    def extract_features(texts: pa.Array) -> np.ndarray:
        words = LetterWords.of(texts)
        type_counts = np.bincount(words.types)
        ngrams, ngrams_per_type = _hash_ngrams(
            words.codes, words.type_starts, words.type_lengths
        )
        letter_counts = np.bincount(
            words.type_scripts, type_counts * words.type_lengths, num_scripts
        )
        return np.concatenate(
            [
                letter_counts,
                np.bincount(
                    ngrams, np.repeat(type_counts, ngrams_per_type), 2**_BUCKET_BITS
                ),
            ]
        )

    letter_counts, ngram_counts = np.hsplit(
        count_features(
            sample, (len(languages), num_scripts + 2**_BUCKET_BITS), extract_features
        ),
        [num_scripts],
    )
    candidates = letter_counts > _MIN_SCRIPT_SHARE * letter_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        languages,
        candidates | ~candidates.any(axis=0),
        log_likelihoods(ngram_counts) / _MAX_NGRAM_LENGTH,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 8.0
) -> DataFrame:
    """Add ``spans`` (start, end, lang; in code points, end exclusive), ``lang_pred`` and ``score``.

    ``lang_pred`` is the language with the highest expected letter count, with ties broken by name, and ``score`` is
    its share of the letters. Null texts and texts without letters get ``und``, 0 and no spans. For a script not
    seen in training, all languages are candidates. ``switch_penalty`` is in nats.
    """
    language_names = pa.array([*model.languages, UNDETERMINED])

    def label_languages(texts: pa.Array) -> pa.Array:
        words = LetterWords.of(texts)
        scores = _score_word_types(words, model).take(words.types, axis=1)
        labels = viterbi_decode(scores, words.counts, switch_penalty)
        span_starts, span_lengths, span_counts = runs(labels, words.counts)

        letter_counts = reduce_segments(np.add, words.ends - words.starts, span_lengths)
        expected_letters = reduce_segments(
            np.add,
            softmax(reduce_segments(np.add, scores, span_lengths)) * letter_counts,
            span_counts,
        )
        spans = to_struct_array(
            start=words.starts[span_starts],
            end=words.ends[span_starts + span_lengths - 1],
            lang=language_names.take(labels[span_starts]),
        )
        return to_struct_array(
            lang_pred=language_names.take(
                np.where(
                    words.counts > 0,
                    expected_letters.argmax(axis=0),
                    len(model.languages),
                )
            ),
            score=expected_letters.max(axis=0)
            / np.maximum(expected_letters.sum(axis=0), 0.5),
            spans=to_list_array(spans, span_counts),
        )

    return with_struct_fields(
        docs,
        make_text_udf(
            label_languages, _RESULT_SCHEMA, 2**25 // max(len(model.languages), 16)
        )("text"),
    )


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the word labels that maximise the sum of ``scores`` (labels x words) minus ``penalty`` per switch."""
    sequences = Lanes(lengths)
    # Score of the best path ending in each label, relative to the best path overall.
    path_scores = sequences.pack(scores - scores.max(axis=0))
    for previous, current in sequences.links:
        step_scores = path_scores[:, current]
        step_scores += np.maximum(path_scores[:, previous], -penalty)
        step_scores -= step_scores.max(axis=0)

    labels = path_scores.argmax(axis=0)
    keep_label = path_scores >= -penalty
    positions = np.arange(path_scores.shape[1])
    for previous, current in reversed(sequences.links):
        np.copyto(
            labels[previous],
            labels[current],
            where=keep_label[labels[current], positions[previous]],
        )
    return sequences.unpack(labels)


def _score_word_types(words: LetterWords, model: LanguageModel) -> np.ndarray:
    """Return log-likelihoods (languages x distinct words) relative to the best language; -inf for non-candidates."""
    scores = np.full(
        (len(model.languages), len(words.type_starts)), -np.inf, np.float32
    )
    for script in np.unique(words.type_scripts):
        types, languages = np.flatnonzero(words.type_scripts == script), np.flatnonzero(
            model.candidates[:, script]
        )
        ngrams, ngrams_per_type = _hash_ngrams(
            words.codes, words.type_starts[types], words.type_lengths[types]
        )
        script_scores = np.stack(
            [
                reduce_segments(
                    np.add, model.weights[language].take(ngrams), ngrams_per_type
                )
                for language in languages
            ]
        )
        scores[np.ix_(languages, types)] = np.maximum(
            script_scores - script_scores.max(axis=0), -_WORD_EVIDENCE
        )
    return scores


def _hash_ngrams(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams ending at each letter or end-of-word boundary, and the n-gram count per word."""
    letters = codes[concat_ranges(starts, lengths + 1)]
    letters[np.cumsum(lengths + 1) - 1] = 0
    ngrams = np.empty((len(letters), _MAX_NGRAM_LENGTH), np.uint32)
    hashes = np.zeros_like(letters)
    for order in range(_MAX_NGRAM_LENGTH):
        # Fibonacci hashing: the multiplier (2**32 / golden ratio) mixes every input bit into the high bits.
        hashes = (
            np.roll(hashes * (letters != 0), 1) + letters + np.uint32(order << 24)
        ) * np.uint32(0x9E3779B1)
        ngrams[:, order] = hashes >> np.uint32(32 - _BUCKET_BITS)
    return ngrams.ravel().astype(np.intp), (lengths + 1) * _MAX_NGRAM_LENGTH
