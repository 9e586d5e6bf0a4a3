"""Tests for the corpus pipeline on a small corpus with one injected case per stage. Toxic words are synthetic."""

import pytest

import corpus_pipeline
from scorebook.llm.corpus import read_table
from scorebook.sources.scratch import stage
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows, table

BENCHMARK_ITEM = generate_text("item", 30)
FOOTER = "\n".join(generate_text(f"footer {line}", 6) for line in range(3))
TOXIC_IDS = set(range(100, 120))
PLANTED_DOCUMENTS = [
    (200, f"{generate_text(200, 50)}\n{FOOTER}"),
    (201, f"{generate_text(201, 50)}\n{FOOTER}"),
    (202, FOOTER),
    (300, generate_text(7, 120) + " more"),
    (400, f"{generate_text(400, 40)} {BENCHMARK_ITEM}"),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [(seed, generate_text(seed, 120)) for seed in range(100)]
    rows += [
        (
            seed,
            " grumph ".join(generate_text(f"{seed} {part}", 30) for part in range(4)),
        )
        for seed in TOXIC_IDS
    ]
    metadata_exprs = [
        "if(doc_id % 9 = 0, NULL, 'xx') AS lang",
        "if(doc_id % 5 = 0, 'books', 'web') AS source",
    ]
    docs_df = documents(spark, rows + PLANTED_DOCUMENTS + make_edge_case_rows())
    tables = {
        "documents": docs_df.selectExpr(
            "*", *metadata_exprs, "bigint(length(text)) AS n_chars"
        ),
        "labels": table(
            spark,
            "doc_id bigint, toxic int",
            [(doc_id, int(doc_id in TOXIC_IDS)) for doc_id, _ in rows],
        ),
        "benchmark": table(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus):
    docs_df, removed_ids = read_table(spark, corpus, "documents"), {}
    for name, apply in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(apply(spark, docs_df, corpus))
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids[name] = {
            row.doc_id
            for row in docs_df.select("doc_id")
            .exceptAll(filtered_df.select("doc_id"))
            .collect()
        }
        docs_df = filtered_df
    assert removed_ids == {
        "toxicity": TOXIC_IDS,
        "line_dedup": {202},
        "near_dedup": {300, 8999},
        "decontamination": {400},
    }
    assert collect_sorted_rows(docs_df.filter("doc_id = 201"), "text", "n_chars") == [
        (generate_text(201, 50), len(generate_text(201, 50)))
    ]

    resampled_df = corpus_pipeline.run(spark, corpus)
    rates = dict(collect_sorted_rows(resampled_df.groupBy("source").avg("rate")))
    assert set(collect_sorted_rows(resampled_df, "doc_id", "text")) <= set(
        collect_sorted_rows(docs_df, "doc_id", "text")
    )
    assert (
        min(rates.values()) < 1 < max(rates.values())
        and not resampled_df.filter("copy = 2").isEmpty()
    )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus, name, apply):
    assert (
        apply(
            spark, stage(read_table(spark, corpus, "documents").limit(0)), corpus
        ).collect()
        == []
    ), name
