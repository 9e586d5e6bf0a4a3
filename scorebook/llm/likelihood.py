"""Text likelihood scoring with a subword lattice model and a word unigram baseline.

Texts are lowercased (A to Z only), tokenised on ASCII whitespace, and terminated with one end token.
The full training word counts stay in a DataFrame. Only the most common words are sent to tasks, which keeps hot keys
out of the shuffle; counts for all other words are looked up with a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
)

from scorebook.llm.arrays import (
    Batches,
    to_list_array,
    to_struct_array,
    map_arrow_partitions,
    make_text_udf,
    reduce_segments,
    slices,
)
from scorebook.llm.lattice import PieceModel
from scorebook.llm.words import split_words
from scorebook.sources.scratch import stage

# Limits on the lookup table sent to each task: number of words, and bytes per word.
COMMON_WORDS, COMMON_WORD_BYTES = 2**18, 64

_SMOOTHING_COUNT = 0.5
_SLICE_BYTES = 2**22


@dataclass(frozen=True)
class CorpusModel:
    """Training corpus statistics: ``words`` (word, count), corpus totals, and the fitted subword model."""

    words: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    pieces: PieceModel


def fit_corpus_model(
    docs: DataFrame, piece_model: PieceModel, passes: int = 2, prior_count: float = 1e4
) -> CorpusModel:
    """Count the words in the corpus and fit the piece probabilities by expectation maximisation.

    The vocabulary is fixed. ``piece_model`` initialises the first pass and adds ``prior_count`` pseudo-counts to every
    pass, so that no piece gets zero probability. With zero ``passes`` or no texts, its probabilities are unchanged.
    """

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            for _, texts in slices(batch["text"], 2 * _SLICE_BYTES):
                words, counts = split_words(texts)[0].value_counts().flatten()
                yield pa.record_batch(
                    {"word": words.cast(pa.string()), "count": counts}
                )

    partial_counts = map_arrow_partitions(
        docs.select("text"), count_words, "word string, count bigint"
    )
    word_counts = stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_texts, (num_words, num_distinct) = (
        docs.count(),
        word_counts.agg(F.sum("count"), count("*")).first(),
    )

    fitted = piece_model
    for _ in range(passes):
        expected_counts = _expected_piece_counts(word_counts, fitted)
        expected_counts[0] = num_texts
        fitted = piece_model.reweighted(expected_counts, prior_count)
    return CorpusModel(
        word_counts,
        num_texts,
        (num_words or 0) + num_texts,
        num_distinct + (num_texts > 0),
        fitted,
    )


def score_texts(
    docs: DataFrame, model: CorpusModel, max_common_words: int = COMMON_WORDS
) -> DataFrame:
    """Return doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score and score for each row.

    ``score`` is the log10 probability of the text over all its segmentations. ``base_score`` is its log10 probability
    under the word unigram model, with additive smoothing of 0.5 for each distinct token and the unknown token. A null
    or empty text has only the end token. Other columns are dropped. ``max_common_words`` affects the query plan, not
    the result.
    """
    min_count = _common_word_threshold(model.words, max_common_words)
    piece_model = model.pieces

    def word_log_probs(words: pa.Array) -> pa.Array:
        return pa.array(piece_model.word_log_probs(words))

    is_common = (col("count") >= min_count) & (
        octet_length("word") <= COMMON_WORD_BYTES
    )
    common_table = (
        model.words.filter(is_common)
        .withColumn("log_prob", make_text_udf(word_log_probs, "double")("word"))
        .toArrow()
    )
    common_words = common_table["word"].combine_chunks().cast(pa.large_string())
    # Append a sentinel entry for rare words, whose lookup returns index -1.
    gains = np.append(
        np.log10(1 + common_table["count"].to_numpy() / _SMOOTHING_COUNT), 0
    )
    log_probs = np.append(common_table["log_prob"].to_numpy(), 0)

    def score_words(texts: pa.Array) -> pa.Array:
        words, counts = split_words(texts)
        encoded = words.dictionary_encode()
        types = encoded.indices.to_numpy()
        lookup_indices = (
            pc.index_in(encoded.dictionary, common_words).fill_null(-1).to_numpy()
        )
        type_log_probs = log_probs[lookup_indices]
        is_rare = lookup_indices < 0
        type_log_probs[is_rare] = piece_model.word_log_probs(
            encoded.dictionary.filter(is_rare)
        )
        rare_words = words.filter(is_rare[types]).cast(pa.string())
        return to_struct_array(
            words=counts,
            log_prob=reduce_segments(np.add, type_log_probs[types], counts)
            + piece_model.log_probs[0],
            gain=reduce_segments(np.add, gains[lookup_indices][types], counts),
            rare=to_list_array(
                rare_words,
                reduce_segments(np.add, is_rare[types].astype(np.int64), counts),
            ),
        )

    score_udf = make_text_udf(
        score_words,
        "words bigint, log_prob double, gain double, rare array<string>",
        _SLICE_BYTES,
    )
    scored = docs.select("doc_id", score_udf("text").alias("own"))
    scored = stage(
        scored.select(monotonically_increasing_id().alias("row"), "doc_id", "own.*")
    )

    rare_counts = scored.select("row", explode("rare").alias("word")).join(
        model.words.filter(~is_common), "word"
    )
    rare_stats = rare_counts.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(log10(1 + col("count") / _SMOOTHING_COUNT)).alias("rare_gain"),
    )
    num_tokens = col("words") + 1
    unknown_log_prob = math.log10(
        _SMOOTHING_COUNT
        / (model.tokens + _SMOOTHING_COUNT * (model.distinct_tokens + 1))
    )
    end_gain = math.log10(1 + model.texts / _SMOOTHING_COUNT)
    joined = scored.withColumn("rare", size("rare")).join(rare_stats, "row", "left")
    return joined.fillna(0, ["rare_known", "rare_gain"]).select(
        "doc_id",
        num_tokens.alias("n_tokens"),
        (expr("words - rare + rare_known") + int(model.texts > 0)).alias("n_known"),
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        (
            num_tokens * unknown_log_prob + col("gain") + col("rare_gain") + end_gain
        ).alias("base_score"),
        (col("log_prob") / math.log(10)).alias("score"),
    )


def _expected_piece_counts(
    word_counts: DataFrame, piece_model: PieceModel
) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(len(piece_model.log_probs))
        for batch in batches:
            counts += piece_model.expected_uses(
                batch["word"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {"node": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    totals = (
        map_arrow_partitions(word_counts, count_partition, "node bigint, uses double")
        .groupBy("node")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(piece_model.log_probs)
    ).astype(float)


def _common_word_threshold(word_counts: DataFrame, max_words: int) -> int:
    """Return a count threshold met by at most ``max_words`` words, using a histogram with four bins per power of two."""
    histogram = word_counts.groupBy(floor(4 * log2("count"))).agg(
        F.max("count"), count("*")
    )
    cumulative_words = 0
    for _, max_count, bin_size in sorted(histogram.collect(), reverse=True):
        if (cumulative_words := cumulative_words + bin_size) > max_words:
            return max_count + 1
    return 1
