"""Queries that apply each operator to a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from scorebook.llm import (
    decontamination,
    language,
    likelihood,
    line_dedup,
    mixing,
    near_duplicates,
    toxicity,
    warc,
)
from scorebook.llm.corpus import in_fold, read_table
from scorebook.llm.fingerprints import fingerprint
from scorebook.llm.lattice import load_pieces
from scorebook.llm.secret_scan import BASE_RULES, ScanCache, scan_history
from scorebook.operators.lookup import materialize_for_joins
from scorebook.sources.scratch import new_folder


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding one of five folds out of training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~in_fold(0)))
    )
    return predictions.select(
        "doc_id", in_fold(0).alias("held_out"), "lang_pred", "score", "spans"
    )


def mixing_rates(
    spark: SparkSession, data_dir: str, domain: str = "lang", flattening: float = 0.5
) -> DataFrame:
    """Compute per-document sampling rates that flatten the token distribution across sources and domains."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.fit_domains(docs, domain), mixing.MixTargets(flattening=flattening)
    )
    return mixing.with_sampling_rates(docs, plan).select(
        "doc_id", "source", "n_tokens", "posteriors", "rate", "copies"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's set of chunk digests, for storage and containment comparisons."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def deduplicated_lines(
    spark: SparkSession,
    data_dir: str,
    min_run: int = line_dedup.MIN_RUN,
    min_words: int = line_dedup.MIN_WORDS,
) -> DataFrame:
    """Remove previously seen runs of lines from each document, and report which lines were removed."""
    deduplicated = line_dedup.dedup_lines(
        read_table(spark, data_dir, "documents"), min_run, min_words
    )
    n_removed = size("removed_lines").cast("bigint").alias("n_removed")
    return deduplicated.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training on the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(toxicity_examples(spark, data_dir))
    )
    return scored.select(
        "doc_id", in_fold(0).alias("held_out"), "score", "predicted", "spans"
    )


def toxicity_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``text`` and ``toxic`` label of the labelled documents, excluding the held-out fold.

    Labels are deduplicated first, so an id that is repeated in both tables does not cause a join explosion.
    """
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~in_fold(0))
        .select("doc_id", "toxic")
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.join(materialize_for_joins(labels.distinct()), "doc_id")


def archived_pages(
    spark: SparkSession, data_dir: str, archives: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and return each page's record.

    Files are written to the new directory ``archives`` if given, and to a scratch directory otherwise.
    """
    output_dir = archives or new_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return warc.index_pages(
        warc.read_archives(spark, output_dir, with_payload=False)
    ).drop("archive", "offset")


def text_likelihoods(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Score each document's log10 probability with word-count and subword-lattice models fit on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    model = likelihood.fit_corpus_model(
        docs.filter(~in_fold(1)), load_pieces(vocabulary)
    )
    scores = likelihood.score_texts(docs, model)
    return scores.select("doc_id", in_fold(1).alias("held_out"), *scores.columns[1:])


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, and flag the one to keep."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(
        docs, near_duplicates.SimilarityConfig(threshold)
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """List the secrets in each document as 'kind:start:end', with counts and a digest of the base-rule findings.

    If ``ledger`` points to the scan cache directory of an earlier run, only new texts are scanned.
    """

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda x: x.kind.isin(*kinds))

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_history(
        docs, ScanCache(spark, ledger or new_folder(spark, "ledger"))
    ).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, literally or with other numbers, names and units, and which."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "leaks"
    )
