"""Tests for detecting verbatim, reformatted and re-parameterised benchmark contamination, using synthetic questions."""

import re

import pytest

from scorebook.llm import queries
from scorebook.llm.corpus import read_table
from scorebook.llm.decontamination import drop_contaminated, flag_contamination
from tests.llm.support import (
    documents,
    capture_executed_plans,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
)
from tests.support import LARGE_TABLE_CONF, collect_sorted_rows, table, using

QUESTION = (
    "{0} walks {2} {4} to the market and {1} walks {3} {4} to the river. "
    "After the first {2} {4}, how much farther than {0} must {1} still walk?"
)
ORIGINAL = QUESTION.format("Alice", "Bob", 3, 7.5, "miles")
NUMBERS = " ".join(str(number * number) for number in range(14))
BENCHMARK_ITEMS = [(1, ORIGINAL)] * 2 + [
    (2, "What is the square root of 81?"),
    (3, NUMBERS),
    (4, "the market"),
    (5, None),
]

CASES = {
    "copied": (
        f"{generate_text(1, 50)} {ORIGINAL} {generate_text(2, 50)}",
        [(1, "verbatim")],
    ),
    "at the end of a long text": (
        f"{generate_text(3, 40_001)} {ORIGINAL}",
        [(1, "verbatim")],
    ),
    "other case and punctuation": (
        " | ".join(ORIGINAL.upper().split()),
        [(1, "verbatim")],
    ),
    "title case": (ORIGINAL.title(), [(1, "verbatim")]),
    "second half only": (ORIGINAL.split(". ")[1], [(1, "verbatim")]),
    "new values": (
        QUESTION.format("Zoë", "Kim", "twelve", "1,200", "km"),
        [(1, "reparameterised")],
    ),
    "new values and a word more": (
        QUESTION.format("Ann", "Kim", 4, 9, "km").replace("river", "river bank"),
        [(1, "reparameterised")],
    ),
    "one name becomes two": (
        QUESTION.replace("than {0}", "than Eve").format("Ann", "Kim", 4, 9, "km"),
        [],
    ),
    "two names become one": (QUESTION.format("Ann", "Ann", 4, 9, "km"), []),
    "one number becomes two": (
        QUESTION.replace("first {2}", "first 5").format("Ann", "Kim", 4, 9, "km"),
        [],
    ),
    "a short item": (
        "Next: What is the square root of 144? Think.",
        [(2, "reparameterised")],
    ),
    "an item of numbers": (f"so {NUMBERS}", [(3, "verbatim")]),
    "other numbers": (" ".join(map(str, range(500))), []),
    "a common phrase": (
        "Nobody knows how much farther than Rome must Carl still walk or ride",
        [],
    ),
    "two items": (f"{NUMBERS}. {ORIGINAL}", [(1, "verbatim"), (3, "verbatim")]),
}


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, "item_id bigint, text string", items).selectExpr(
        "*", "0 AS item", "0 AS doc_id"
    )


@pytest.fixture(
    scope="module", params=[{}, LARGE_TABLE_CONF], ids=["broadcast", "shuffled"]
)
def flagged(request, spark):
    docs_df = documents(
        spark,
        [
            *enumerate(text for text, _ in CASES.values()),
            *make_edge_case_rows(),
            *[(None, ORIGINAL)] * 2,
        ],
    )
    with using(spark, request.param):
        return capture_executed_plans(
            spark, lambda: flag_contamination(docs_df, benchmark(spark)).collect()
        )


@pytest.mark.parametrize("case", CASES)
def test_flags_expected_leaks(flagged, case):
    text, expected = CASES[case]
    [row] = [row for row in flagged[0] if row.text == text]
    assert [
        (leak.item_id, leak.kind) for leak in row.leaks
    ] == expected and row.contaminated == bool(expected)


def test_returns_one_result_per_edge_case_row(flagged):
    edge_case_rows = [row for row in flagged[0] if row.doc_id not in range(len(CASES))]
    assert len(edge_case_rows) == len(
        make_edge_case_rows()
    ) + 2 and preserves_extra_columns(edge_case_rows)
    assert all(row.contaminated == (row.text == ORIGINAL) for row in edge_case_rows)


def test_plan_has_no_python_udfs_or_cross_joins(flagged):
    assert "regexp_replace" in flagged[1] and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", flagged[1]
    )


@pytest.mark.parametrize("size", [10, 16, 17, 18])
def test_detects_item_with_inserted_word_at_every_offset(spark, size):
    words = "which of these old river towns was first to build a stone bridge over its deep northern gorge".split()[
        :size
    ]
    edited_words = [*words[: size // 2], "really", *words[size // 2 :]]
    docs_df = documents(
        spark,
        [(offset, " ".join(["so"] * offset + edited_words)) for offset in range(4)],
    )
    rows = flag_contamination(
        docs_df, benchmark(spark, [(1, " ".join(words))])
    ).collect()
    assert [[tuple(leak) for leak in row.leaks] for row in rows] == [
        [(1, "verbatim", 1.0)]
    ] * 4


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [(1, ORIGINAL)])
    assert (
        drop_contaminated(docs_df, benchmark(spark, [])).collect() == docs_df.collect()
    )
    assert drop_contaminated(documents(spark, []), benchmark(spark)).collect() == []


def test_query_matches_13_gram_overlap_reference(spark, small_data):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row.text)
            for row in read_table(spark, small_data, "benchmark").collect()
        )
    )
    doc_rows = collect_sorted_rows(
        read_table(spark, small_data, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in doc_rows
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, small_data), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(contaminated for _, contaminated in expected)
