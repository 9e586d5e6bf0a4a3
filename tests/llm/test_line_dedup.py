"""Tests for line deduplication, checked against a brute-force sliding-window reference."""

import itertools
import random

import pytest

from scorebook.llm import queries
from scorebook.llm.corpus import read_table
from scorebook.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.support import (
    documents,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
    spaced,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_line_dedup(rows, min_run, min_words=50):
    seen, cleaned = set(), {}
    for doc_id, text in sort_rows(set(rows)):
        lines, removed_lines = (text or "").split("\n"), set()
        nonblank_lines = [
            (index, line.strip(" \t\r\x0b\x0c")) for index, line in enumerate(lines)
        ]
        nonblank_lines = [(index, line) for index, line in nonblank_lines if line]
        for start, width in itertools.product(
            range(len(nonblank_lines)), range(1, min_run + 1)
        ):
            indices, window = zip(*nonblank_lines[start : start + width], strict=True)
            if (
                len(window) < width
                or width < min_run
                and len(spaced(" ".join(window))) < min_words
            ):
                continue
            if window in seen:
                removed_lines.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_lines
        )
        cleaned[doc_id, text] = (doc_id, text and deduped_text, sorted(removed_lines))
    return sort_rows(cleaned[row] for row in rows)


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_removes_duplicate_runs_after_first_occurrence(spark, as_if_large, min_run):
    rng = random.Random(min_run)
    lines = ["a", "b", "c", " c\r", "d", "e", ""]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 25))))
        for doc_id in range(120)
    ] + make_edge_case_rows()
    actual = dedup_lines(documents(spark, rows), min_run).collect()
    assert sort_rows(
        (row.doc_id, row.text, row.removed_lines) for row in actual
    ) == reference_line_dedup(rows, min_run)
    assert any(row.removed_lines for row in actual) and preserves_extra_columns(actual)


def test_removes_short_duplicate_runs_only_when_min_words_is_met(spark):
    rng = random.Random(0)
    lines = ["", *(" \t".join([f"w{index}"] * (1 + index % 7)) for index in range(40))]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 25))))
        for doc_id in range(150)
    ]
    actual_df = dedup_lines(documents(spark, rows), min_run=4, min_words=7)
    assert (
        collect_sorted_rows(actual_df, "doc_id", "text", "removed_lines")
        == reference_line_dedup(rows, 4, 7)
        != reference_line_dedup(rows, 4)
    )


def test_removes_duplicate_paragraph_and_adjacent_duplicate_lines(spark):
    paragraph = generate_text(1, 50)
    short_paragraph = generate_text(2, 49)
    texts = [
        f"title\n{paragraph}\nend\n{short_paragraph}",
        f"a\n{paragraph}\nend\nb",
        f"title\n{paragraph}\nc",
        short_paragraph,
    ]
    deduped_df = drop_repeated_lines(documents(spark, list(enumerate(texts))))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, "a\nb"),
        (2, "c"),
        (3, short_paragraph),
    ]


def test_extends_runs_in_both_directions_and_drops_emptied_documents(spark):
    rows = [
        (1, "c\nx\ne"),
        (2, "a\nb\nc\nd\ne"),
        (3, "x\na\nb\n\nc\nd\ne\ny"),
        (4, "b\nc\nd\n"),
    ]
    docs_df = documents(spark, [*rows, (5, "a\nb"), (6, None)])
    deduped_df = drop_repeated_lines(docs_df)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        rows[0],
        rows[1],
        (3, "x\ny"),
        (5, "a\nb"),
        (6, None),
    ]
    assert deduped_df.columns == docs_df.columns


def test_scales_to_documents_with_many_lines(spark):
    lines = [f"line {index}" for index in range(60_000)]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(["new", *lines[30_000:], *(line.upper() for line in lines)])),
    ]
    actual_df = dedup_lines(documents(spark, rows)).selectExpr(
        "doc_id", "n_lines", r"size(split(text, '\n'))"
    )
    assert collect_sorted_rows(actual_df) == [(1, 60_000, 60_000), (2, 90_001, 60_001)]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_on_full_corpus(spark, small_data):
    rows = collect_sorted_rows(
        read_table(spark, small_data, "documents"), "doc_id", "text"
    )
    actual_df = queries.deduplicated_lines(spark, small_data)
    assert collect_sorted_rows(
        actual_df, "doc_id", "text", "removed_lines"
    ) == reference_line_dedup(rows, 3)
