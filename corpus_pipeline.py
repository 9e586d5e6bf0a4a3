"""Build a training mix from raw documents in five stages.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which also contains
``labels`` and ``benchmark``. Each result is materialized as Parquet, so losing an executor never recomputes
an earlier stage. Extra columns pass through, and empty input produces empty output.

    spark-submit --py-files scorebook.zip --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <mix>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from scorebook.llm import decontamination, line_dedup, mixing, near_duplicates, toxicity
from scorebook.llm.corpus import read_table
from scorebook.llm.queries import toxicity_examples
from scorebook.session import build_session
from scorebook.sources.scratch import Staging, stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the corpus labels. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(toxicity_examples(spark, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences, drop documents left empty, and recompute ``n_chars``.

    Texts that were already null or empty are kept.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the smallest ID in each near-duplicate cluster. Texts without words are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so the token count per source and language is proportional to the square root of its size.

    Adds ``n_tokens``, ``rate`` and ``copy``. Null sources are treated as a single source. Language is always
    predicted from the text, so a null ``lang`` only excludes a document from the classifier's training examples.
    """
    return mixing.resample(
        docs, mixing.plan_mix(docs, mixing.fit_domains(docs, "lang"))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_transform) = STAGES
    with Staging() as staging:
        for _, transform in intermediate_stages:
            docs = staging.stage(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
