"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is
the directory containing the ``documents`` and ``benchmark`` Parquet tables.

Every stage drops rows with a null ``doc_id`` and deduplicates by id, keeping the row with the greatest
text. Other columns pass through regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.llm.cli import add_job, run_command
from featureloom.llm.corpus import deduplicate_by_key, exclude_documents
from featureloom.llm.decontamination import measure_contamination
from featureloom.llm.line_dedup import dedup_lines
from featureloom.llm.mixing import assign_cyclic_weights, plan_mixture, repeat_documents
from featureloom.llm.quality_rules import evaluate_quality
from featureloom.llm.queries import SOURCE_WEIGHTS, read_table
from featureloom.llm.simhash import find_near_duplicates
from featureloom.llm.staging import stage
from featureloom.sources.scratch import temporary_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with empty or null text."""
    return exclude_documents(docs, evaluate_quality(docs).filter("NOT kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents are retained even if they end up empty. Null text stays null, with a null ``n_chars``.
    """
    deduped_df = dedup_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Texts without words form one cluster."""
    return exclude_documents(
        docs, find_near_duplicates(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a window of benchmark text. Empty and null texts are retained."""
    return exclude_documents(
        docs,
        measure_contamination(
            docs, read_table(spark, sf_dir, "benchmark"), slack=0
        ).filter("contaminated"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents to match the source weights, returning one row per copy, numbered by ``epoch``.

    A null source is treated as its own source. Empty or null text adds nothing to a source's word count.
    """
    docs = deduplicate_by_key(docs)
    return repeat_documents(
        docs, plan_mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage_fn) = STAGES
    with temporary_dir(spark, "pipeline") as staging_dir:
        for _, stage_fn in filter_stages:
            docs = stage(stage_fn(spark, docs, sf_dir), staging_dir)
        return stage(final_stage_fn(spark, docs, sf_dir))


if __name__ == "__main__":
    run_command(add_job(ArgumentParser(), run))
