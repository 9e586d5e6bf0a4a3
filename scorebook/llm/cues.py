"""Derive word labels from document labels using cues: words or stems far more frequent in flagged documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log,
    when,
)

from scorebook.llm.arrays import (
    Batches,
    to_list_array,
    to_struct_array,
    hash_spans,
    mix64,
    segment_ids,
    map_arrow_partitions,
    concat_ranges,
    reduce_segments,
    slices,
    start_offsets,
)
from scorebook.llm.corpus import deterministic_uniform
from scorebook.llm.words import LetterWords
from scorebook.sources.scratch import Staging

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
PASSAGES_PER_KIND = 8000
# Limit the lexicon to this many top-scoring candidates, since it is sent to every task.
LEXICON_SIZE = 50_000

_SHORTEST_STEM, _LONGEST_STEM = 3, 8
_PASSAGE_WORDS = 24
# A cue's minimum flagged-to-clean frequency ratio, and the minimum number of flagged documents containing it.
_MIN_LIFT, _MIN_DOCUMENTS = 8, 3


def hash_stems(words: LetterWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each distinct word followed by its prefixes, and the number of hashes per word."""
    stem_counts = 1 + (
        words.type_lengths.clip(_SHORTEST_STEM - 1, _LONGEST_STEM) - _SHORTEST_STEM + 1
    )
    lengths = concat_ranges(_SHORTEST_STEM - 1, stem_counts)
    lengths[start_offsets(stem_counts)] = words.type_lengths
    hashes = hash_spans(words.codes, np.repeat(words.type_starts, stem_counts), lengths)
    hashes[start_offsets(stem_counts)] = mix64(hashes[start_offsets(stem_counts)])
    return hashes.view(np.int64), stem_counts


def label_passages(
    sample_df: DataFrame,
    staging: Staging,
    passages_per_kind: int = PASSAGES_PER_KIND,
    lexicon_size: int = LEXICON_SIZE,
) -> DataFrame:
    """Extract short passages (``text``, ``spans``) from a materialised sample with ``label`` 1 (flagged) or 0.

    Spans mark the cue words in flagged documents. Stratified sampling keeps about ``passages_per_kind`` passages
    with a cue and as many without. Passages with a cue come from both flagged and clean documents, so that a tagger
    also sees benign uses. Cues are selected from the ``lexicon_size`` top-scoring stems.
    """
    lexicon = pd.Index(_find_cues(sample_df, staging, lexicon_size))

    def split_passages(batches: Batches) -> Batches:
        for is_flagged, texts, words in _iter_labelled_words(batches):
            hashes, stem_counts = hash_stems(words)
            is_cue = reduce_segments(
                np.logical_or, lexicon.get_indexer(hashes) >= 0, stem_counts
            )[words.types]
            is_positive = is_cue & is_flagged
            first_words = np.flatnonzero(
                concat_ranges(0, words.counts) % _PASSAGE_WORDS == 0
            )
            lengths = np.diff(first_words, append=len(is_cue))
            passage_offsets = np.repeat(words.starts[first_words], lengths)
            spans = to_struct_array(
                start=(words.starts - passage_offsets)[is_positive],
                end=(words.ends - passage_offsets)[is_positive],
            )
            decoded_texts = [
                raw.decode(errors="replace")
                for raw in texts.cast(pa.large_binary()).to_pylist()
            ]
            bounds = np.column_stack(
                [
                    segment_ids(words.counts)[first_words],
                    passage_offsets[first_words],
                    words.ends[first_words + lengths - 1],
                ]
            )
            yield pa.record_batch(
                {
                    "text": pa.array(
                        [
                            decoded_texts[i][start:end]
                            for i, start, end in bounds.tolist()
                        ],
                        pa.string(),
                    ),
                    "spans": to_list_array(
                        spans,
                        reduce_segments(np.add, is_positive.astype(np.int64), lengths),
                    ),
                    "cued": reduce_segments(np.logical_or, is_cue, lengths),
                }
            )

    passage_counts = Observation()
    passages_df = map_arrow_partitions(
        sample_df, split_passages, f"text string, spans {SPANS_TYPE}, cued boolean"
    )
    passages_df = staging.stage(
        passages_df.observe(
            passage_counts, count_if("cued").alias("cued"), count("*").alias("all")
        )
    )
    stratum_size = when(col("cued"), passage_counts.get["cued"]).otherwise(
        passage_counts.get["all"] - passage_counts.get["cued"]
    )
    return passages_df.where(
        deterministic_uniform("text") * stratum_size < passages_per_kind
    ).drop("cued")


def _find_cues(sample_df: DataFrame, staging: Staging, lexicon_size: int) -> np.ndarray:
    """Find cues by counting all stems, then recounting candidates by distinct context so copied passages count once."""

    def count_stems(batches: Batches) -> Batches:
        for is_flagged, _, words in _iter_labelled_words(batches):
            hashes, stem_counts = hash_stems(words)
            frequencies = [
                np.bincount(words.types[mask], minlength=len(stem_counts))
                for mask in (is_flagged, ~is_flagged)
            ]
            yield pa.record_batch(
                [hashes, *np.repeat(frequencies, stem_counts, axis=1)],
                ["stem", "flagged", "clean"],
            )

    sum_exprs = [F.sum(name).alias(name) for name in ("flagged", "clean")]
    totals = Observation()
    counts_df = (
        map_arrow_partitions(
            sample_df, count_stems, "stem bigint, flagged bigint, clean bigint"
        )
        .groupBy("stem")
        .agg(*sum_exprs)
    )
    has_min_support = col("flagged") >= _MIN_DOCUMENTS
    counts_df = staging.stage(
        counts_df.observe(
            totals, *sum_exprs, count_if(has_min_support).alias("tested")
        ).where(has_min_support)
    )
    if not all(totals.get.values()):
        return np.empty(0, np.int64)
    score, is_cue = _score_association(**totals.get)
    candidates = (
        counts_df.where(is_cue)
        .orderBy(score.desc(), "stem")
        .limit(lexicon_size)
        .toArrow()
    )
    candidate_stems = pd.Index(candidates["stem"].to_numpy())
    clean_counts = candidates["clean"].to_numpy()

    def find_occurrences(batches: Batches) -> Batches:
        for _, _, words in _iter_labelled_words(batches):
            hashes, stem_counts = hash_stems(words)
            stem_offsets = start_offsets(stem_counts)[words.types]
            candidate_idx = candidate_stems.get_indexer(hashes)[
                concat_ranges(stem_offsets, stem_counts[words.types])
            ]
            word_idx = segment_ids(stem_counts[words.types])[candidate_idx >= 0]
            candidate_idx = candidate_idx[candidate_idx >= 0]
            word_hashes = hashes[stem_offsets].view(np.uint64)
            positions = concat_ranges(0, words.counts)
            context_hashes = mix64(
                mix64(np.roll(word_hashes, 1) * (positions > 0)) + word_hashes
            ) + np.roll(word_hashes * (positions > 0), -1)
            doc_hashes = np.repeat(
                reduce_segments(np.add, context_hashes, words.counts), words.counts
            )
            columns = [
                candidate_stems.to_numpy()[candidate_idx],
                clean_counts[candidate_idx],
                *np.stack([context_hashes[word_idx], doc_hashes[word_idx]]).view(
                    np.int64
                ),
            ]
            yield pa.record_batch(columns, ["stem", "clean", "context", "document"])

    flagged_df = sample_df.where("label = 1")
    occurrences_df = map_arrow_partitions(
        flagged_df,
        find_occurrences,
        "stem bigint, clean bigint, context bigint, document bigint",
    )
    distinct_counts_df = occurrences_df.groupBy("stem", "clean").agg(
        count_distinct("context").alias("flagged"),
        count_distinct("document").alias("documents"),
    )
    return (
        distinct_counts_df.where(is_cue & (col("documents") >= _MIN_DOCUMENTS))
        .toArrow()["stem"]
        .to_numpy()
    )


def _score_association(flagged: int, clean: int, tested: int) -> tuple[Column, Column]:
    """Return a stem's log-likelihood ratio against independence, and whether it qualifies as a cue.

    A cue must reach the minimum lift and a significance threshold corrected for multiple testing.
    """
    occurrences = col("flagged") + col("clean")
    score = sum(
        col(name)
        * log(greatest(col(name), lit(1)) / (occurrences * (total / (flagged + clean))))
        for name, total in (("flagged", flagged), ("clean", clean))
    )
    lift = (col("flagged") / flagged) / ((col("clean") + 0.5) / clean)
    return score, (lift >= _MIN_LIFT) & (score >= math.log(tested) + 2)


def _iter_labelled_words(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, pa.Array, LetterWords]]:
    """For each slice, yield a mask of the words in flagged documents, the texts, and their words."""
    for batch in batches:
        for indices, texts in slices(batch["text"], 2**21):
            words = LetterWords.of(texts)
            yield np.repeat(
                batch["label"].to_numpy()[indices] == 1, words.counts
            ), texts, words
