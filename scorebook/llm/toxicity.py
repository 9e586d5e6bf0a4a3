"""Toxic span detection and document scoring with a linear-chain CRF (Lafferty et al., ICML 2001).

The conditional random field (CRF) tags each word as toxic or not from the word, its stems and adjacent tags.
It trains on span-annotated passages; :mod:`scorebook.llm.cues` derives these when only document labels exist.
Span offsets come from forward-backward marginals, and a logistic regression on their aggregates scores the document.
Scoring is one pass over the texts, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, struct, xxhash64

from scorebook.llm.arrays import (
    Lanes,
    to_list_array,
    to_struct_array,
    segment_ids,
    make_text_udf,
    reduce_segments,
    runs,
    slices,
)
from scorebook.llm.corpus import with_struct_fields
from scorebook.llm.cues import (
    LEXICON_SIZE,
    PASSAGES_PER_KIND,
    SPANS_TYPE,
    label_passages,
    hash_stems,
)
from scorebook.llm.learning import minimise, stratified_sample
from scorebook.llm.words import LetterWords
from scorebook.sources.scratch import Staging

MAX_PASSAGES = 20_000

_FEATURE_BITS = 20
_RIDGE = 0.1
# Log-odds are clipped to this bound so that the odds do not overflow a double.
_MAX_LOG_ODDS = 100.0


@dataclass(frozen=True)
class SpanTagger:
    """CRF tagger. A toxic tag scores ``bias`` plus the word's stem ``weights``, plus ``coupling`` after a toxic tag."""

    weights: np.ndarray
    bias: float
    coupling: float

    def tag(self, text: Column | str) -> Column:
        """Return a struct of ``spans`` (runs of words with a toxic probability of at least 0.5) and ``evidence``.

        ``evidence`` holds the maximum marginal and a soft count and density of toxic words. All three are near 0
        for a non-toxic text of any length, because marginals are squared before they are summed.
        """

        def tag_spans(texts: pa.Array) -> pa.Array:
            words = LetterWords.of(texts)
            features, feature_counts = _hash_features(words)
            log_odds = (
                reduce_segments(np.add, self.weights[features], feature_counts).astype(
                    float
                )
                + self.bias
            )
            sequences = Lanes(words.counts)
            marginals = sequences.unpack(
                forward_backward(
                    log_odds[sequences.pack(words.types)], self.coupling, sequences
                )[1]
            )

            soft_count = reduce_segments(np.add, marginals**2, words.counts)
            density = 100 * soft_count / np.maximum(words.counts, 1)
            evidence = np.column_stack(
                [
                    reduce_segments(np.maximum, marginals, words.counts),
                    np.log1p([soft_count, density]).T,
                ]
            )
            run_starts, run_lengths, run_counts = runs(marginals >= 0.5, words.counts)
            is_toxic = marginals[run_starts] >= 0.5
            spans = to_struct_array(
                start=words.starts[run_starts[is_toxic]],
                end=words.ends[(run_starts + run_lengths - 1)[is_toxic]],
            )
            return to_struct_array(
                spans=to_list_array(
                    spans,
                    reduce_segments(np.add, is_toxic.astype(np.int64), run_counts),
                ),
                evidence=to_list_array(evidence.ravel(), np.full(len(texts), 3)),
            )

        return make_text_udf(
            tag_spans, f"spans {SPANS_TYPE}, evidence array<double>", 2**21
        )(text)


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and a logistic regression that maps its evidence to a document's toxicity probability."""

    tagger: SpanTagger
    intercept: float
    slopes: list[float]

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score``, ``predicted`` and ``spans``."""
        tagged = self.tagger.tag(text)
        log_odds = sum(
            (slope * tagged.evidence[i] for i, slope in enumerate(self.slopes)),
            lit(self.intercept),
        )
        score = 1 / (1 + exp(-log_odds))
        predicted = (score >= 0.5).cast("int")
        return struct(
            score.alias("score"),
            predicted.alias("predicted"),
            tagged.spans.alias("spans"),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and ``spans`` (code points, end exclusive).

    A text that is null or has no words gets no spans and the intercept-only score.
    """
    return with_struct_fields(docs, model.assess("text"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out documents predicted to be toxic, leaving the rest unchanged."""
    return docs.filter(model.assess("text").predicted == 0)


def fit_toxicity(
    examples: DataFrame,
    label: str = "toxic",
    texts_per_label: int = 3000,
    passages_per_kind: int = PASSAGES_PER_KIND,
    max_passages: int = MAX_PASSAGES,
    lexicon_size: int = LEXICON_SIZE,
) -> ToxicityModel:
    """Fit a model to documents labelled 1 (toxic) or 0, sampling about ``texts_per_label`` per class.

    The CRF trains on about ``passages_per_kind`` passages with a cue and as many without, up to
    ``max_passages`` in total. Cues are selected from the top ``lexicon_size`` stems.

    Rows with no label or text are dropped. If either class is missing, the model tags no spans and returns a
    constant score: high if all examples are toxic, otherwise low.
    """
    binary_df = examples.select((col(label).cast("int") != 0).alias("toxic"), "text")
    labels, label_counts, sample_df = stratified_sample(
        binary_df, "toxic", texts_per_label
    )
    if len(labels) < 2:
        return ToxicityModel(
            _noop_tagger(),
            float(np.log(label_counts.sum() + 2)) * (1 if any(labels) else -1),
            [],
        )

    with Staging() as staging:
        sample_df = staging.stage(sample_df)
        tagger = fit_tagger(
            label_passages(sample_df, staging, passages_per_kind, lexicon_size),
            max_passages,
        )
        tagged_df = sample_df.select(
            "label", tagger.tag("text").evidence.alias("evidence")
        )
        rows = np.array(
            sorted([row.label, 1.0, *row.evidence] for row in tagged_df.collect())
        ).reshape(-1, 5)

    targets, evidence = rows[:, 0], rows[:, 1:]
    # Each class was sampled at a different rate, so weight by the inverse sampling rate.
    sample_weights = np.maximum(label_counts / texts_per_label, 1)[targets.astype(int)]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = evidence @ params
        log_partition = np.logaddexp(0, log_odds)
        loss = (
            sample_weights @ (log_partition - targets * log_odds)
            + _RIDGE / 2 * params @ params
        )
        return (
            loss,
            (sample_weights * (np.exp(log_odds - log_partition) - targets)) @ evidence
            + _RIDGE * params,
        )

    intercept, *slopes = minimise(loss_and_gradient, evidence.shape[1]).tolist()
    return ToxicityModel(tagger, intercept, slopes)


def fit_tagger(passages: DataFrame, max_passages: int = MAX_PASSAGES) -> SpanTagger:
    """Fit the CRF by maximum likelihood to passages, such as sentences, with ``text`` and toxic ``spans``.

    A word is labelled toxic if it starts in a span. At most ``max_passages`` are used, sampled by hash.
    """
    sample = (
        passages.select("text", "spans")
        .orderBy(xxhash64("text", "spans"))
        .limit(max_passages)
        .toArrow()
    )
    spans = sample["spans"].combine_chunks()
    batches, type_offset = [], 0
    for row_indices, texts in slices(sample["text"].combine_chunks()):
        words = LetterWords.of(texts)
        batches.append(
            (
                *_hash_features(words),
                words.types + type_offset,
                words.counts,
                _spans_to_tags(words, spans.take(row_indices)),
            )
        )
        type_offset += len(words.type_starts)
    features, feature_counts, types, word_counts, tags = map(
        np.concatenate, zip(*batches, strict=True)
    )
    if not tags.any():
        return _noop_tagger()

    sequences = Lanes(word_counts)
    active_features, features = np.unique(features, return_inverse=True)
    types, tags = sequences.pack(types), sequences.pack(tags).astype(float)
    observed_pairs = sum(tags[prev] @ tags[curr] for prev, curr in sequences.links)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias, coupling = params[:-2], *params[-2:]
        log_odds = (
            reduce_segments(np.add, weights[features], feature_counts) + bias
        ).clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)[types]
        log_partition, marginals, expected_pairs = forward_backward(
            log_odds, coupling, sequences
        )
        residuals = np.bincount(types, marginals - tags, len(feature_counts))
        gradient = np.append(
            np.bincount(features, np.repeat(residuals, feature_counts)),
            [residuals.sum(), expected_pairs - observed_pairs],
        )
        loss = log_partition - log_odds @ tags - coupling * observed_pairs
        return loss + _RIDGE / 2 * params @ params, gradient + _RIDGE * params

    params = minimise(loss_and_gradient, len(active_features) + 2, steps=60)
    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    weights[active_features] = params[:-2]
    return SpanTagger(weights, *params[-2:].tolist())


def forward_backward(
    log_odds: np.ndarray, coupling: float, sequences: Lanes
) -> tuple[float, np.ndarray, float]:
    """Return the log partition function, per-word toxic marginals and the expected number of adjacent toxic pairs.

    With two tags, the forward message is a scalar: the odds of a toxic tag given the words so far.
    """
    transition_factor = np.exp(np.clip(coupling, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    odds = np.exp(log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    for prev, curr in sequences.links:
        prev_odds = odds[prev]
        odds[curr] *= (1 + transition_factor * prev_odds) / (1 + prev_odds)

    marginals = odds / (1 + odds)
    prob_given_next_toxic = transition_factor * odds / (1 + transition_factor * odds)
    prob_delta = prob_given_next_toxic - marginals
    next_marginals = np.zeros_like(odds)
    for prev, curr in reversed(sequences.links):
        next_marginals[prev] = marginals[curr]
        marginals[prev] += prob_delta[prev] * marginals[curr]
    return (
        np.log1p(odds).sum(),
        marginals,
        (next_marginals * prob_given_next_toxic).sum(),
    )


def _hash_features(words: LetterWords) -> tuple[np.ndarray, np.ndarray]:
    hashes, feature_counts = hash_stems(words)
    return hashes & (2**_FEATURE_BITS - 1), feature_counts


def _spans_to_tags(words: LetterWords, spans: pa.Array) -> np.ndarray:
    """Return a mask of the words that start within a span of their text. Spans may overlap and be unsorted."""
    word_keys = segment_ids(words.counts) << 32 | words.starts
    text_prefixes = spans.value_parent_indices().to_numpy() << 32
    start_keys, end_keys = (
        np.sort(text_prefixes | spans.flatten().field(name).to_numpy())
        for name in ("start", "end")
    )
    return start_keys.searchsorted(word_keys, "right") > end_keys.searchsorted(
        word_keys, "right"
    )


def _noop_tagger() -> SpanTagger:
    return SpanTagger(np.zeros(2**_FEATURE_BITS, np.float32), -_MAX_LOG_ODDS, 0.0)
