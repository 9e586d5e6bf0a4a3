"""Tests for CRF inference against brute force and toxicity training from document labels. Toxic words are synthetic."""

import itertools
import random

import numpy as np
import pytest

from scorebook.llm import queries
from scorebook.llm.arrays import Lanes
from scorebook.llm.corpus import read_table
from scorebook.llm.cues import SPANS_TYPE
from scorebook.llm.toxicity import (
    drop_toxic,
    fit_tagger,
    fit_toxicity,
    forward_backward,
    score_toxicity,
)
from tests.llm.support import (
    documents,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows, table

TOXIC_WORDS = ("grumph", "zwack", "plonkish")


def make_toxic_text(seed, num_words):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    examples = [(make_toxic_text(seed, 80), 1) for seed in range(30)] + [
        (generate_text(seed, 80), 0) for seed in range(30, 200)
    ]
    # Near duplicates of a toxic document must not cause a rare, harmless word in them to be learned as toxic.
    examples += [
        (f"{generate_text(seed, 3)} ba ke harmless li mo {make_toxic_text(0, 80)}", 1)
        for seed in range(40)
    ]
    return fit_toxicity(
        table(
            spark,
            "text string, toxic int",
            [*examples, (None, 1), ("", 0), ("grumph", None)],
        )
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 1.5])
def test_forward_backward_matches_brute_force(coupling):
    lengths = np.array([4, 0, 1, 6])
    log_odds = np.random.default_rng(2).normal(size=lengths.sum()) * 2
    sequences = Lanes(lengths)
    log_partition = 0.0
    marginals = []
    expected_pairs = 0.0
    for sequence_log_odds in filter(len, np.split(log_odds, np.cumsum(lengths))):
        tags = np.array(list(itertools.product([0, 1], repeat=len(sequence_log_odds))))
        adjacent_pairs = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        weights = np.exp(tags @ sequence_log_odds + coupling * adjacent_pairs)
        log_partition += np.log(weights.sum())
        marginals.extend(weights @ tags / weights.sum())
        expected_pairs += weights @ adjacent_pairs / weights.sum()

    actual = forward_backward(sequences.pack(log_odds), coupling, sequences)
    assert (actual[0], actual[2]) == pytest.approx((log_partition, expected_pairs))
    assert sequences.unpack(actual[1]) == pytest.approx(marginals)


def test_training_data_limits_are_configurable(spark):
    rows = [(make_toxic_text(seed, 80), 1) for seed in range(30)] + [
        (generate_text(seed, 80), 0) for seed in range(30, 90)
    ]
    train_df = table(spark, "text string, toxic int", rows)
    baseline_weights = fit_toxicity(train_df).tagger.weights
    for limit_name in ("passages_per_kind", "max_passages"):
        assert (
            0
            < np.count_nonzero(
                fit_toxicity(train_df, **{limit_name: 10}).tagger.weights
            )
            < np.count_nonzero(baseline_weights)
        )
    assert not np.allclose(
        fit_toxicity(train_df, lexicon_size=1).tagger.weights,
        baseline_weights,
        atol=0.1,
    )


def test_tagger_learns_context_from_labelled_spans(spark):
    passages = [
        (f"ba grumph face {generate_text(seed, 5)}", [{"start": 3, "end": 14}])
        for seed in range(40)
    ]
    passages += [(f"ba ke face {generate_text(seed, 5)}", None) for seed in range(80)]
    tagger = fit_tagger(table(spark, f"text string, spans {SPANS_TYPE}", passages))
    docs_df = documents(spark, [(1, "li 😀 Grumph face, mo"), (2, "li face mo")])
    assert collect_sorted_rows(docs_df, "doc_id", tagger.tag("text").spans) == [
        (1, [(5, 16)]),
        (2, []),
    ]


def test_classifies_unseen_documents_by_toxic_words(spark, model):
    rows = [
        (
            seed,
            (
                make_toxic_text(seed, 100)
                if seed % 2
                else generate_text(seed, 100) + " harmless"
            ),
        )
        for seed in range(1000, 1040)
    ]
    rows.append((1041, generate_text(5, 20_000) + " zwack ba grumph ke plonkish" * 20))
    for row in score_toxicity(documents(spark, rows), model).collect():
        tagged_words = [
            word
            for span in row.spans
            for word in row.text[span.start : span.end].split()
        ]
        assert tagged_words == [
            word for word in row.text.split() if word in TOXIC_WORDS
        ]
        assert row.predicted == row.doc_id % 2 == (row.score >= 0.5)
    assert collect_sorted_rows(drop_toxic(documents(spark, rows), model), "doc_id") == [
        (seed,) for seed in range(1000, 1040, 2)
    ]


def test_scores_edge_case_rows_as_non_toxic_without_shuffle(spark, model):
    scored_df = score_toxicity(
        documents(spark, make_edge_case_rows()).selectExpr("*", "'old' AS spans"), model
    )
    rows = scored_df.collect()
    assert (
        len(rows) == len(make_edge_case_rows())
        and preserves_extra_columns(rows)
        and "Exchange" not in get_physical_plan(scored_df)
    )
    assert all(0 <= row.score < 0.5 and row.spans == [] for row in rows)


@pytest.mark.parametrize(
    ("examples", "predicted"),
    [([], 0), ([("a", 0)], 0), ([("a", 1)], 1), ([("", 1), ("a", 0), ("b", 0)], 0)],
    ids=["no examples", "all clean", "all toxic", "no cue"],
)
def test_insufficient_labels_produce_constant_predictions(spark, examples, predicted):
    model = fit_toxicity(table(spark, "text string, toxic int", examples))
    scored_df = score_toxicity(documents(spark, [(1, "a grumph"), (2, None)]), model)
    assert collect_sorted_rows(scored_df, "predicted", "spans") == [(predicted, [])] * 2


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_duplicate_labels_do_not_cause_join_fan_out(spark, tmp_path):
    documents(spark, [(1, "a grumph")] * 3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table(spark, "doc_id bigint, toxic int", [(1, 1)] * 50).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert (
        collect_sorted_rows(
            queries.toxicity_examples(spark, str(tmp_path)), "text", "toxic"
        )
        == [("a grumph", 1)] * 3
    )


def test_held_out_accuracy(spark, medium_data):
    scored_df = queries.toxicity_scores(spark, medium_data).filter("held_out")
    rows = scored_df.join(read_table(spark, medium_data, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.01
