"""Tests for language identification, including Viterbi decoding against brute force and held-out accuracy."""

import itertools

import numpy as np
import pytest

from scorebook.llm import queries
from scorebook.llm.corpus import read_table
from scorebook.llm.language import viterbi_decode, fit_languages, identify_languages
from scorebook.llm.learning import MAX_LABELS
from tests.llm.support import (
    documents,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan, table

SYLLABLES = {
    "north": ("sk", "or", "vi", "ng", "el", "th"),
    "south": ("la", "mi", "to", "ra", "ne", "el"),
    "east": ("да", "ни", "ко", "ст", "ов"),
}


def generate_language_text(language, seed, num_words):
    return generate_text(seed, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (generate_language_text(language, seed, 80), language)
        for language in SYLLABLES
        for seed in range(10)
    ]
    return fit_languages(
        table(
            spark,
            "text string, lang string",
            [*examples, (None, "west"), ("ignored", None)],
        )
    )


def identify(spark, model, *texts, **options):
    return sorted(
        identify_languages(
            documents(spark, enumerate(texts)), model, **options
        ).collect()
    )


@pytest.mark.parametrize("penalty", [0.0, 0.7, 3.0])
def test_viterbi_path_matches_brute_force(penalty):
    lengths = np.array([5, 0, 1, 7, 3])
    scores = np.random.default_rng(1).normal(size=(3, lengths.sum()))
    scores[0, 2] = -np.inf

    def find_best_path(doc_scores):
        paths = itertools.product(range(3), repeat=doc_scores.shape[1])
        positions = range(doc_scores.shape[1])
        return max(
            paths,
            key=lambda path: doc_scores[path, positions].sum()
            - penalty * np.count_nonzero(np.diff(path)),
        )

    expected = [
        label
        for doc_scores in np.split(scores, np.cumsum(lengths), axis=1)
        for label in find_best_path(doc_scores)
    ]
    assert viterbi_decode(scores, lengths, penalty).tolist() == expected


def test_foreign_sentence_starts_new_span_but_loanword_does_not(spark, model):
    north_text = generate_language_text("north", 100, 40)
    south_text = "lamito " + generate_language_text("south", 101, 15)
    texts = (
        f"😀 {north_text}. {south_text}!",
        f"{north_text} lamito {north_text}",
        f"{north_text} дани",
    )
    mixed, loanword, other_script = identify(spark, model, *texts)
    boundary = 2 + len(north_text)
    assert list(map(tuple, mixed.spans)) == [
        (2, boundary, "north"),
        (boundary + 2, boundary + 2 + len(south_text), "south"),
    ]
    assert mixed.lang_pred == "north" and 0.6 < mixed.score < 0.85
    assert [span.lang for span in loanword.spans] == ["north"]
    assert [span.lang for span in other_script.spans] == ["north", "east"]


def test_long_text_is_scored_without_truncation(spark, model):
    [row] = identify(
        spark,
        model,
        generate_language_text("north", 1, 9000)
        + " "
        + generate_language_text("south", 2, 12_000),
    )
    assert row.lang_pred == "south"


def test_script_restricts_candidate_languages_for_unseen_letters(spark, model):
    cyrillic, greek = identify(spark, model, "жужжащий шмель", "καλημέρα")
    assert (cyrillic.lang_pred, cyrillic.score) == ("east", 1.0)
    assert greek.lang_pred in SYLLABLES and greek.score < 0.9


def test_labels_edge_case_rows_without_shuffle(spark, model):
    labelled_df = identify_languages(
        documents(spark, make_edge_case_rows()).selectExpr("*", "'old' AS score"), model
    )
    rows = labelled_df.collect()
    assert (
        len(rows) == len(make_edge_case_rows())
        and preserves_extra_columns(rows)
        and "Exchange" not in get_physical_plan(labelled_df)
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred != "und")
            == has_letter
            == bool(row.spans)
            == (0 < row.score <= 1)
        )


def test_handles_empty_tables(spark, model):
    assert identify(spark, model) == []
    empty_model = fit_languages(table(spark, "text string, lang string", []))
    assert identify(spark, empty_model, "words")[0].lang_pred == "und"


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="distinct values"):
        fit_languages(
            spark.range(MAX_LABELS + 1).selectExpr(
                "'text' AS text", "string(id) AS lang"
            )
        )


def test_held_out_accuracy(spark, small_data):
    predictions_df = queries.document_languages(spark, small_data).filter("held_out")
    rows = predictions_df.join(
        read_table(spark, small_data, "documents"), "doc_id"
    ).collect()
    assert (
        len(rows) > 100 and np.mean([row.lang == row.lang_pred for row in rows]) > 0.97
    )
