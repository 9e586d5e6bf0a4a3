"""Tests for data mixing: sampling rates must meet their targets while staying as close to uniform as possible."""

import numpy as np
import pytest

from scorebook.llm import queries
from scorebook.llm.mixing import (
    MixPlan,
    MixTargets,
    fit_domains,
    plan_mix,
    resample,
    with_sampling_rates,
)
from tests.llm.support import (
    documents,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    LARGE_TABLE_CONF,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
    using,
)

SYLLABLES = {
    "code": ("if", "for", "def", "var"),
    "law": ("act", "lex", "jur", "tor"),
    "news": ("day", "say", "win"),
}
FREE = {None: 1}


def about(domain, seed, num_words):
    return generate_text(seed, num_words, SYLLABLES[domain])


@pytest.fixture(scope="module")
def classifier(spark):
    examples = [
        (about(domain, seed, 200), domain) for domain in SYLLABLES for seed in range(10)
    ]
    return fit_domains(
        table(spark, "text string, domain string", [*examples, ("unlabelled", None)]),
        "domain",
    )


@pytest.fixture(scope="module")
def docs(spark):
    domains = ["news"] * 7 + ["code"] * 2 + ["law"]
    rows = [
        (seed, about(domains[seed % 10], seed, 10 + seed % 37))
        for seed in range(100, 700)
    ]
    rows += [
        (1, "if act"),
        *(row for row in make_edge_case_rows() if len(row[1] or "") < 100_000),
    ]
    source_expr = (
        "CASE doc_id % 7 WHEN 0 THEN 'books' WHEN 1 THEN NULL ELSE 'web' END AS source"
    )
    return documents(spark, rows).selectExpr("*", source_expr, "'old' AS rate")


def totals(rows, groups):
    token_counts = np.array([row.n_tokens for row in rows])
    memberships = np.array(
        [
            [row.posteriors.get(group, row.source == group) for row in rows]
            for group in groups
        ]
    )
    return (
        memberships * token_counts / token_counts.sum(),
        memberships,
        np.array([row.rate for row in rows]),
    )


def test_rates_match_closed_form_when_bounds_are_inactive(docs, classifier):
    targets = MixTargets(
        {"code": 3, "law": 2, "news": 5}, {"web": 6, "books": 2, None: 2}, volume=0.5
    )
    rates_df = with_sampling_rates(
        docs, plan_mix(docs, classifier, targets, tolerance=1e-7)
    )
    rows = rates_df.collect()
    token_shares, memberships, rates = totals(
        rows, ["code", "law", "news", "web", "books", None]
    )
    target_shares = np.array([0.15, 0.1, 0.25, 0.3, 0.1, 0.1])
    expected_rates = (
        0.5
        + memberships.T
        @ np.linalg.lstsq(
            token_shares @ memberships.T,
            target_shares - 0.5 * token_shares.sum(axis=1),
            rcond=1e-9,
        )[0]
    )
    assert token_shares @ rates == pytest.approx(
        target_shares, abs=1e-6
    ) and rates == pytest.approx(expected_rates, abs=1e-4)
    assert (
        len(rows) == docs.count()
        and preserves_extra_columns(rows)
        and "Exchange" not in get_physical_plan(rates_df)
    )

    rows_by_id = {row.doc_id: row for row in rows}
    assert min(rows_by_id[1].posteriors["code"], rows_by_id[1].posteriors["law"]) > 0.3
    assert rows_by_id[9000].n_tokens == 0 and list(
        rows_by_id[9000].posteriors.values()
    ) == pytest.approx([1 / 3] * 3)


def test_rates_are_clipped_to_bounds(docs, classifier):
    targets = MixTargets(
        {"code": 50, "law": 45, "news": 5},
        {"web": 5, "books": 5},
        volume=0.2,
        max_rate=4,
    )
    plan = plan_mix(docs, classifier, targets, tolerance=1e-3)
    token_shares, _, rates = totals(
        with_sampling_rates(docs, plan).collect(),
        ["code", "law", "news", "web", "books", None],
    )
    assert token_shares @ rates == pytest.approx(
        [0.1, 0.09, 0.01, 0.1, 0.1, 0], abs=2e-3
    )
    assert (
        token_shares @ rates == pytest.approx(plan.expected)
        and rates.min() == 0
        and rates.max() <= 4
    )


def test_infeasible_target_returns_closest_mix_and_warns(docs, classifier, caplog):
    plan = plan_mix(
        docs, classifier, MixTargets({"law": 1}, FREE, max_rate=2), tolerance=1e-2
    )
    rows = with_sampling_rates(docs, plan).collect()
    assert {row.rate for row in rows if row.posteriors["law"] > 0.99} == {2.0}
    assert "misses a target" in caplog.text


def test_resample_replicates_documents_by_sampling_rate(docs, classifier):
    plan = plan_mix(
        docs, classifier, MixTargets({"code": 1, "law": 1, "news": 1}, FREE)
    )
    rows = with_sampling_rates(docs, plan).collect()
    assert all(abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies * row.n_tokens for row in rows) == pytest.approx(
        sum(row.n_tokens for row in rows), rel=0.06
    )
    expected = sort_rows(
        (row.doc_id, row.text, copy_index + 1)
        for row in rows
        for copy_index in range(row.copies)
    )
    assert (
        collect_sorted_rows(
            resample(docs.repartition(5), plan), "doc_id", "text", "copy"
        )
        == expected
    )


def test_resample_preserves_input_columns_that_collide_with_internal_names(
    docs, classifier
):
    input_df = docs.selectExpr(
        "*", "'mine' AS copies", "'mine' AS posteriors", "'old' AS copy"
    )
    resampled_df = resample(input_df, MixPlan(classifier, MixTargets(), []))
    assert set(collect_sorted_rows(resampled_df, "copies", "posteriors", "copy")) == {
        ("mine", "mine", 1)
    }


@pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLE_CONF], ids=["broadcast", "shuffled"]
)
def test_meets_per_source_targets_with_many_sources(spark, settings):
    sizes = {f"host{index}": 100 + index for index in range(300)} | {
        "small": 16,
        "tiny": 1,
        None: 49,
    }
    rows = [
        (doc_id, "ba " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    docs_df = table(spark, "doc_id bigint, text string, source string", rows)
    with using(spark, settings):
        plan = plan_mix(docs_df, fit_domains(docs_df.limit(0), "source"))
        rates = dict(
            with_sampling_rates(docs_df, plan).select("source", "rate").collect()
        )
    assert [rates.pop("tiny"), rates.pop("small")] == pytest.approx([4, 4])
    scale = (sum(sizes.values()) - 4 * (1 + 16)) / sum(
        sizes[source] ** 0.5 for source in rates
    )
    assert rates == pytest.approx(
        {source: scale / size**0.5 for source, size in sizes.items() if size > 16}
    )


def test_rare_domain_is_upsampled_at_max_rate(spark, classifier, caplog):
    rows = [
        (seed, about(("news", "code")[seed % 2], seed, 5000)) for seed in range(40)
    ] + [(40, "act lex " * 5)]
    docs_df = documents(spark, rows).selectExpr("*", "'web' AS source")
    rates_df = with_sampling_rates(docs_df, plan_mix(docs_df, classifier))
    *common_rows, (_, rare_tokens, rare_rate) = sorted(
        collect_sorted_rows(rates_df, "doc_id", "n_tokens", "rate")
    )
    assert rare_tokens / sum(
        size for _, size, _ in common_rows
    ) < 1e-4 and rare_rate == pytest.approx(4, abs=0.05)
    assert [rate for _, _, rate in common_rows] == pytest.approx([1] * 40, abs=0.05)
    assert "1 of the domains below their flattened share" in caplog.text


def test_rejects_unknown_domain(docs, classifier):
    with pytest.raises(ValueError, match="weights must be among"):
        plan_mix(docs, classifier, MixTargets({"poetry": 1}, FREE))


def test_rates_default_to_one_without_tokens_or_labels(docs):
    for input_df in (docs.filter("text IS NULL"), docs.limit(0)):
        plan = plan_mix(input_df, fit_domains(input_df, "source"))
        assert (
            collect_sorted_rows(resample(input_df, plan), "rate", "copy")
            == [(1.0, 1)] * input_df.count()
        )


def test_query_applies_square_root_sampling_to_languages_and_sources(spark, small_data):
    rows = queries.mixing_rates(spark, small_data).collect()
    for groups in (list(rows[0].posteriors), list({row.source for row in rows})):
        token_shares, _, rates = totals(rows, groups)
        sqrt_shares = np.sqrt(token_shares.sum(axis=1))
        assert token_shares @ rates == pytest.approx(
            sqrt_shares / sqrt_shares.sum(), abs=1e-4
        )
