"""Tests for near-duplicate detection, checked against all-pairs Jaccard similarity."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from scorebook.llm import queries, statements
from scorebook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from scorebook.sources.scratch import stage
from tests.llm.support import (
    documents,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
    spaced,
)
from tests.support import assert_matches_sql, sort_rows, collect_sorted_rows


def make_numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def variant(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def reference_duplicate_groups(rows, threshold):
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in (spaced(text) for _, text in rows)
    ]
    groups = [{index} for index in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        if shingle_sets[a] and len(shingle_sets[a] & shingle_sets[b]) >= Fraction(
            str(threshold)
        ) * len(shingle_sets[a] | shingle_sets[b]):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups, strict=True):
        canonical_id = min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, len(shingles), canonical_id, doc_id == canonical_id


def test_groups_are_exact_when_large_buckets_are_split_into_blocks(spark, as_if_large):
    cluster = [
        variant(generate_text("crowd", 150), seed, seed % 5) for seed in range(150)
    ]
    chain = [make_numbered_words(6 * index, 6 * index + 104) for index in range(25)]
    # The second and third texts share exactly 85 and 84 of the first text's 100 shingles.
    borderline = [
        make_numbered_words(0, 104, "b"),
        make_numbered_words(0, 89, "b"),
        make_numbered_words(16, 104, "b"),
    ]
    short_texts = [
        "One two",
        "one\tTWO\n",
        "two one",
        "É",
        "é",
        "",
        None,
        generate_text("no id", 40),
    ]
    texts = cluster + chain + borderline + short_texts
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts, -20), *make_edge_case_rows()]
    actual_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(0.85), block_rows=4
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        reference_duplicate_groups(rows, 0.85)
    )


def test_keeps_one_row_per_duplicate_group(spark, either_size):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (3, variant(text, 1, 1)),
        (3, variant(text, 2, 1)),
        (None, text),
        (8, other_text),
        (8, other_text),
    ]
    docs_df = documents(spark, [*rows, (10, ""), (11, ""), (12, None)])
    deduped_df = drop_near_duplicates(docs_df)
    actual = deduped_df.collect()
    assert sorted(row.doc_id for row in actual) == [3, 8, 10, 11, 12]
    assert deduped_df.columns == docs_df.columns and preserves_extra_columns(actual)


def test_dropping_few_duplicates_does_not_shuffle_documents(spark):
    deduped_df = drop_near_duplicates(
        stage(
            documents(
                spark,
                [
                    (1, generate_text(1, 30)),
                    (2, generate_text(1, 30)),
                    (3, generate_text(3, 30)),
                ],
            )
        )
    )
    assert collect_sorted_rows(deduped_df, "doc_id") == [(1,), (3,)]
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("shared", "passes"), [(95, True), (80, True), (30, False)])
def test_odd_sketches_accurately_estimate_high_jaccard_similarity(shared, passes):
    config, num_pairs = SimilarityConfig(0.8), 300
    texts = [
        make_numbered_words(0, 4 + size, f"pair{pair_id}-")
        for pair_id in range(num_pairs)
        for size in (100, shared)
    ]
    signatures = config.sign(pa.array(texts, pa.large_string()))
    sketches, bands = (
        signatures.field(name).values.to_numpy().reshape(num_pairs, 2, -1)
        for name in ("sketch", "bands")
    )
    hamming_distances = np.bitwise_count(
        (sketches[:, 0] ^ sketches[:, 1]).view(np.uint64)
    ).sum(axis=1)
    if passes:
        num_bits = config.sketch_bits
        estimates = 1 + num_bits / (4 * config.samples) * np.log(
            1 - 2 * hamming_distances / num_bits
        )
        assert (
            estimates.mean() == pytest.approx(shared / 100, abs=0.01)
            and estimates.std() < 0.035
        )
        assert (hamming_distances <= config.max_odd_bits).all() and (
            bands[:, 0] == bands[:, 1]
        ).any(axis=1).all()
    else:
        assert (hamming_distances > config.max_odd_bits).all()


def test_query_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, small_data),
        small_data,
        statements.NEAR_DUPLICATE_GROUPS_SQL,
    )
