"""Resample a corpus so that its domains and sources match target token shares.

A classifier trained on a labelled table gives each document a posterior over the domains, so a document counts
partly towards several. Every document gets a sampling rate, its expected number of copies. The rates minimize the
squared error between expected and target token totals, using accelerated projected gradient descent from a uniform
rate.

Each rate update depends only on the document's posteriors, one short vector and one scalar for its source. The solver
therefore stores those instead of the rates, and each step is a single aggregation. Per-source targets, totals and
steps stay in a DataFrame, so the number of sources is not limited.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_remove,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from scorebook.llm.arrays import (
    to_list_array,
    to_struct_array,
    make_text_udf,
    reduce_segments,
)
from scorebook.llm.corpus import attach, deterministic_uniform, temp_column_name
from scorebook.llm.learning import (
    count_features,
    log_likelihoods,
    stratified_sample,
    softmax,
)
from scorebook.llm.words import hash_words
from scorebook.operators.lookup import materialize_for_joins
from scorebook.sources.scratch import Staging

log = logging.getLogger(__name__)

UNKNOWN_DOMAIN = "unknown"

_BUCKETS = 2**16
# Words are not independent evidence, so cap a text's effective word count to avoid overconfident posteriors.
_INDEPENDENT_WORDS = 8
# Below this token share a group's tolerance scales down with it; otherwise any rate would pass for a small group.
_SMALL_SHARE = 0.01
# Ridge term that stops a domain with little within-source variance from pushing all rates to their bounds. It is
# capped at the larger of a domain's share and target, so that rates in very small domains still get updated.
_RIDGE = 1e-4


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes classifier over hashed words."""

    domains: list
    log_priors: np.ndarray
    weights: np.ndarray

    def classify(self, text: Column | str) -> Column:
        """Return a struct of ``n_tokens`` and the domain ``posteriors``. A text without words gets the priors."""

        def domain_posteriors(texts: pa.Array) -> pa.Array:
            buckets, counts = _word_buckets(texts)
            scores = np.stack(
                [
                    reduce_segments(np.add, weights.take(buckets), counts)
                    for weights in self.weights
                ]
            )
            tempered = scores / np.maximum(counts / _INDEPENDENT_WORDS, 1)
            posteriors = softmax(self.log_priors[:, None] + tempered).T.ravel()
            return to_struct_array(
                n_tokens=counts,
                posteriors=to_list_array(
                    posteriors, np.full(len(texts), len(self.domains))
                ),
            )

        return make_text_udf(
            domain_posteriors, "n_tokens bigint, posteriors array<double>"
        )(text)


def fit_domains(
    examples: DataFrame, label: str, texts_per_domain: int = 3000
) -> DomainClassifier:
    """Train on about ``texts_per_domain`` labelled texts per domain. Without any, the only domain is 'unknown'."""
    domains, totals, sample = stratified_sample(examples, label, texts_per_domain)
    if not domains:
        return DomainClassifier(
            [UNKNOWN_DOMAIN], np.zeros(1), np.zeros((1, _BUCKETS), np.float32)
        )

    def count_buckets(texts: pa.Array) -> np.ndarray:
        return np.bincount(_word_buckets(texts)[0], minlength=_BUCKETS)

    counts = count_features(sample, (len(domains), _BUCKETS), count_buckets)
    return DomainClassifier(
        domains, np.log(totals / totals.sum()), log_likelihoods(counts)
    )


@dataclass(frozen=True)
class MixTargets:
    """The target mix. Weights are relative, and unlisted domains or sources get a weight of 0.

    If ``domains`` or ``sources`` is None, each group's weight is its current token count raised to the power
    ``flattening``: 1 keeps the shares and 0 makes them uniform. The source key None covers all unlisted sources,
    including null, so ``sources={None: 1}`` leaves them unconstrained. ``volume`` is the size of the mix relative to
    the corpus. A flattened target is capped at ``max_rate`` times the current token count; the remainder is
    redistributed to the other groups, with a warning.
    """

    domains: Mapping[object, float] | None = None
    sources: Mapping[str | None, float] | None = None
    flattening: float = 0.5
    volume: float = 1.0
    max_rate: float = 4.0


@dataclass(frozen=True)
class MixPlan:
    """The fitted sampling rates, stored as the gradient steps that produce them.

    A step holds one value per domain, followed by its momentum. ``source_steps`` holds the per-source values: a
    DataFrame of ``key`` and ``steps`` or, if the targets name the sources, one list per named source and one for the
    rest. ``wanted`` and ``expected`` are the target and expected token totals as fractions of the corpus: first for
    the domains, then for the sources of those lists.
    """

    classifier: DomainClassifier
    targets: MixTargets
    steps: list[np.ndarray] = field(default_factory=list)
    source_steps: DataFrame | list[list[float]] = field(default_factory=list)
    wanted: np.ndarray | None = None
    expected: np.ndarray | None = None

    def rate(self, posteriors: Column, source_steps: Column) -> Column:
        """Compute a document's sampling rate by replaying the steps. An unseen source adds 0 to each step."""

        def make_state(shares: Column, rate: Column, prev_rate: Column) -> Column:
            return struct(
                shares.alias("shares"), rate.alias("rate"), prev_rate.alias("previous")
            )

        def combine_steps(domain_step: Column, source_step: Column) -> Column:
            return struct(
                domain_step.alias("common"),
                coalesce(source_step, lit(0.0)).alias("own"),
            )

        def apply_step(state: Column, step: Column) -> Column:
            gradient = _dot(state.shares, step.common) + step.own
            updated = (
                state.rate
                + element_at(step.common, -1) * (state.rate - state.previous)
                - gradient
            )
            return make_state(
                state.shares,
                greatest(lit(0.0), least(updated, lit(self.targets.max_rate))),
                state.rate,
            )

        steps = zip_with(
            _matrix_literal(self.steps), coalesce(source_steps, array()), combine_steps
        )
        initial_rate = lit(_uniform_rate(self.targets))
        return aggregate(
            steps, make_state(posteriors, initial_rate, initial_rate), apply_step
        ).rate


def plan_mix(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets = MixTargets(),
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> MixPlan:
    """Fit a sampling rate between 0 and ``max_rate`` for each document. Requires ``text`` and ``source`` columns.

    Stops once every total is within ``tolerance`` of its target, measured as a share of the corpus's tokens. The
    tolerance is proportionally tighter for a domain or source with less than 1% of them. Infeasible targets yield
    the closest mix and a warning. A corpus without tokens keeps the uniform rate.
    """
    plan = MixPlan(classifier, targets)
    n_domains = len(classifier.domains)
    with Staging() as staging:
        classified = docs.select(
            _source_key(targets).alias("key"), classifier.classify("text").alias("own")
        )
        doc_stats = staging.stage(classified.select("key", "own.*")).filter(
            "n_tokens > 0"
        )
        source_totals = staging.stage(
            _sum_tokens_by_source(doc_stats, col("n_tokens"), n_domains)
        )
        if not (total_tokens := source_totals.agg(F.sum("total")).first()[0]):
            return replace(
                plan, wanted=np.zeros(n_domains), expected=np.zeros(n_domains)
            )
        share = col("total") / total_tokens
        initial_rate = _uniform_rate(targets)
        mean_posteriors = transform("by_domain", lambda x: x / col("total"))
        sources = source_totals.select(
            "key", share.alias("share"), mean_posteriors.alias("blend")
        )
        sources = _with_targets(sources, targets).withColumns(
            {
                "steps": array().cast("array<double>"),
                "total": col("share") * initial_rate,
                "previous": col("share") * initial_rate,
                "by_domain": transform("blend", lambda x: x * col("share")),
            }
        )
        sources, metrics = _store_sources(sources, n_domains, staging)
        domain_shares = np.array(metrics["by_domain"])
        target_totals = _domain_targets(domain_shares, classifier.domains, targets)

        # Whitening the residual gives the gradient a Lipschitz constant of 1, however the groups overlap. Sources are
        # disjoint, so they can be eliminated, which leaves the within-source covariance of the domains.
        covariance = (
            _covariance(
                attach(doc_stats, col("key"), sources.select("key", "blend")), n_domains
            )
            / total_tokens
        )
        domain_scale = np.maximum(domain_shares, target_totals).clip(
            np.finfo(float).eps
        )
        preconditioner = np.linalg.inv(
            covariance + np.diag(np.minimum(domain_scale, _RIDGE))
        )
        tol_scale = np.minimum(domain_scale / _SMALL_SHARE, 1)
        expected = prev_expected = domain_shares * initial_rate
        residual = prev_residual = expected - target_totals - metrics["excess"]
        while (
            max(
                (np.abs(expected - target_totals) / tol_scale).max(),
                metrics["scaled_miss"],
            )
            > tolerance
        ):
            n_steps, max_change = len(plan.steps), max(
                (np.abs(expected - prev_expected) / tol_scale).max(),
                metrics["scaled_move"],
            )
            if n_steps == max_steps or n_steps and max_change < tolerance / 10:
                max_error = max(np.abs(expected - target_totals).max(), metrics["miss"])
                log.warning(
                    "the closest mix misses a target by %.2g%% of all tokens",
                    100 * max_error,
                )
                break
            momentum = max(n_steps - 1, 0) / (n_steps + 2)
            gradient = preconditioner @ (
                residual + momentum * (residual - prev_residual)
            )
            # Posteriors sum to 1, so the per-source terms can absorb the component that is common to all documents.
            plan = replace(
                plan,
                steps=[
                    *plan.steps,
                    np.append(gradient - domain_shares @ gradient, momentum),
                ],
            )
            sources, metrics = _store_sources(
                _apply_last_step(doc_stats, sources, plan, total_tokens),
                n_domains,
                staging,
            )
            prev_expected, expected = expected, np.array(metrics["by_domain"])
            prev_residual, residual = (
                residual,
                expected - target_totals - metrics["excess"],
            )
        return _with_source_steps(
            replace(plan, wanted=target_totals, expected=expected), sources
        )


def with_sampling_rates(docs: DataFrame, plan: MixPlan, seed: int = 0) -> DataFrame:
    """Add ``n_tokens``, ``posteriors`` by domain, ``rate``, and ``copies`` (the stochastically rounded rate).

    Rounding depends only on id, text and ``seed``. A null or empty text has no tokens and the prior as its posterior.
    """
    return _with_rate_columns(docs, plan, "n_tokens", "posteriors", "rate").withColumn(
        "copies", _copies(seed)
    )


def resample(docs: DataFrame, plan: MixPlan, seed: int = 0) -> DataFrame:
    """Return one row per copy from :func:`with_sampling_rates`, with ``n_tokens``, ``rate`` and a 1-based ``copy``."""
    docs_with_rates = _with_rate_columns(docs, plan, "n_tokens", "rate")
    return docs_with_rates.withColumn(
        "copy", explode(array_remove(sequence(lit(0), _copies(seed)), 0))
    )


def _with_rate_columns(docs: DataFrame, plan: MixPlan, *columns: str) -> DataFrame:
    steps_col = temp_column_name()
    key = _source_key(plan.targets)
    if isinstance(plan.source_steps, DataFrame):
        docs = attach(
            docs, key, plan.source_steps.withColumnRenamed("steps", steps_col)
        )
    else:
        docs = docs.withColumn(
            steps_col,
            get(_matrix_literal(plan.source_steps), _place(key, plan.targets)),
        )
    prediction = plan.classifier.classify("text")
    rate_columns = {
        "n_tokens": prediction.n_tokens,
        "posteriors": map_from_arrays(
            lit(plan.classifier.domains), prediction.posteriors
        ),
        "rate": plan.rate(prediction.posteriors, col(steps_col)),
    }
    return docs.withColumns({name: rate_columns[name] for name in columns}).drop(
        steps_col
    )


def _copies(seed: int) -> Column:
    return floor(col("rate") + deterministic_uniform("doc_id", "text", lit(seed))).cast(
        "int"
    )


def _word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = hash_words(texts)
    return hashes.view(np.int64) & (_BUCKETS - 1), counts


def _uniform_rate(targets: MixTargets) -> float:
    return float(min(targets.volume, targets.max_rate))


def _named_sources(targets: MixTargets) -> list[str]:
    return [source for source in targets.sources or () if source is not None]


def _source_key(targets: MixTargets) -> Column:
    """Return a document's source join key, wrapped in a struct to make the join null-safe."""
    source = col("source").cast("string")
    if targets.sources is not None:
        source = when(source.isin(_named_sources(targets)), source)
    return struct(source.alias("source"))


def _place(key: Column, targets: MixTargets) -> Column:
    """Return a source's 0-based index among the named sources. Unlisted sources share the last index."""
    names = _named_sources(targets)
    position = array_position(lit(names).cast("array<string>"), key.source)
    return when(position > 0, position - 1).otherwise(len(names)).cast("int")


def _named_source_targets(targets: MixTargets) -> np.ndarray:
    return targets.volume * _shares(targets.sources, [*_named_sources(targets), None])


def _with_targets(sources: DataFrame, targets: MixTargets) -> DataFrame:
    """Add each source's target total as ``wanted``, given its current ``share``."""
    if targets.sources is not None:
        return sources.withColumn(
            "wanted",
            _matrix_literal([_named_source_targets(targets)])[0][
                _place(col("key"), targets)
            ],
        )
    weight = F.pow("share", targets.flattening)
    cap = col("share") * targets.max_rate

    def get_cap_stats(scale: float) -> tuple[int, float, float]:
        is_capped = weight * scale > cap
        sums = (
            F.sum(when(cond, value).otherwise(0.0))
            for cond, value in ((is_capped, cap), (~is_capped, weight))
        )
        return sources.agg(count_if(is_capped), *sums).first()

    return sources.withColumn(
        "wanted",
        least(weight * _solve_target_scale(get_cap_stats, targets, "sources"), cap),
    )


def _domain_targets(
    shares: np.ndarray, domains: list, targets: MixTargets
) -> np.ndarray:
    if targets.domains is not None:
        return targets.volume * _shares(targets.domains, domains)
    weights = np.where(shares > 0, shares**targets.flattening, 0)
    caps = shares * targets.max_rate

    def get_cap_stats(scale: float) -> tuple[int, float, float]:
        is_capped = weights * scale > caps
        return is_capped.sum(), caps[is_capped].sum(), weights[~is_capped].sum()

    return np.minimum(
        weights * _solve_target_scale(get_cap_stats, targets, "domains"), caps
    )


def _solve_target_scale(
    get_cap_stats: Callable[[float], tuple[int, float, float]],
    targets: MixTargets,
    group_label: str,
) -> float:
    """Find the factor that scales weights to targets summing to ``volume``, with each target capped by ``max_rate``.

    For a given factor, ``get_cap_stats`` returns the number of capped groups, the sum of their caps, and the total
    weight of the uncapped groups.
    """
    scale, prev_n_capped = 0.0, -1
    while True:
        n_capped, capped_total, uncapped_weight = get_cap_stats(scale)
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        scale = (targets.volume - capped_total) / uncapped_weight
        prev_n_capped = n_capped
    if n_capped:
        log.warning(
            "max_rate = %g keeps %d of the %s below their flattened share",
            targets.max_rate,
            n_capped,
            group_label,
        )
    return scale


def _shares(weights: Mapping, names: list) -> np.ndarray:
    values = np.array([weights.get(name, 0.0) for name in names], float)
    if set(weights) - set(names) or values.min() < 0 or not values.sum() > 0:
        raise ValueError(f"weights must be among {names}, not negative and not all 0")
    return values / values.sum()


def _sum_tokens_by_source(
    doc_stats: DataFrame, tokens: Column, n_domains: int
) -> DataFrame:
    """Sum ``tokens`` per source ``key``, both overall (``total``) and per domain (``by_domain``)."""
    doc_tokens = doc_stats.select("key", "posteriors", tokens.alias("tokens"))
    by_domain = _weighted_vector_sum("posteriors", col("tokens"), n_domains)
    return doc_tokens.groupBy("key").agg(
        F.sum("tokens").alias("total"), by_domain.alias("by_domain")
    )


def _covariance(doc_stats: DataFrame, n_domains: int) -> np.ndarray:
    """Compute the token-weighted Gram matrix of the posteriors, centred on their source's mean (``blend``)."""
    centred = doc_stats.select(
        "n_tokens",
        zip_with("posteriors", "blend", lambda x, mean: x - mean).alias("own"),
    )
    deviations = centred.select("*", posexplode("own").alias("domain", "deviation"))
    sums = deviations.groupBy("domain").agg(
        _weighted_vector_sum("own", expr("n_tokens * deviation"), n_domains)
    )
    return np.array([row for _, row in sorted(sums.collect())])


def _apply_last_step(
    doc_stats: DataFrame, sources: DataFrame, plan: MixPlan, total_tokens: int
) -> DataFrame:
    """Append each source's term of the plan's last step and recompute its expected token totals."""
    step, total = plan.steps[-1], col("total")
    residual = total + float(step[-1]) * (total - col("previous")) - col("wanted")
    source_step = residual / col("share") - _dot(
        col("blend"), _matrix_literal([step])[0]
    )
    updated = sources.withColumns(
        {"steps": array_append("steps", source_step), "previous": total}
    ).drop("total", "by_domain")
    expected_share = (
        col("n_tokens") / total_tokens * plan.rate(col("posteriors"), col("steps"))
    )
    totals = _sum_tokens_by_source(
        doc_stats.join(updated.select("key", "steps"), "key"),
        expected_share,
        len(plan.classifier.domains),
    )
    return totals.join(updated, "key")


def _store_sources(
    sources: DataFrame, n_domains: int, staging: Staging
) -> tuple[DataFrame, dict]:
    """Materialize ``sources`` and return it with metrics, where ``excess`` is the source residuals summed by domain."""
    residual = col("total") - col("wanted")
    observation = Observation()
    tol_scale = least(greatest("share", "wanted") / _SMALL_SHARE, lit(1.0))
    observed = sources.observe(
        observation,
        _weighted_vector_sum("by_domain", lit(1.0), n_domains).alias("by_domain"),
        _weighted_vector_sum("blend", residual, n_domains).alias("excess"),
        F.max(F.abs(residual)).alias("miss"),
        F.max(F.abs(residual) / tol_scale).alias("scaled_miss"),
        F.max(F.abs(col("total") - col("previous")) / tol_scale).alias("scaled_move"),
    )
    return materialize_for_joins(observed, staging.stage), observation.get


def _with_source_steps(plan: MixPlan, sources: DataFrame) -> MixPlan:
    """Add the per-source steps to the plan. Named sources are few enough to collect, which avoids a join."""
    if plan.targets.sources is None:
        return replace(
            plan, source_steps=materialize_for_joins(sources.select("key", "steps"))
        )
    by_source = {row.key.source: (row.steps, row.total) for row in sources.collect()}
    default = ([0.0] * len(plan.steps), 0.0)
    steps, totals = zip(
        *(
            by_source.get(name, default)
            for name in [*_named_sources(plan.targets), None]
        ),
        strict=True,
    )
    target_totals = np.append(plan.wanted, _named_source_targets(plan.targets))
    expected = np.append(plan.expected, totals)
    return replace(
        plan, source_steps=list(steps), wanted=target_totals, expected=expected
    )


def _weighted_vector_sum(vector_col: str, weight: Column, size: int) -> Column:
    return array(*(F.sum(col(vector_col)[i] * weight) for i in range(size)))


def _dot(left: Column, right: Column) -> Column:
    products = transform(left, lambda x, i: x * right[i])
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _matrix_literal(rows: Iterable[Iterable[float]]) -> Column:
    rows_sql = ", ".join(
        f"array({', '.join(f'{float(value)!r}D' for value in row)})" for row in rows
    )
    return expr(f"array({rows_sql})").cast("array<array<double>>")
