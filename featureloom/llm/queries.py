"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Every query takes ``(spark, data_dir)``. The tables are ``documents`` (doc_id, text, source),
``benchmark`` (item_id, text), ``labels`` (doc_id, quality) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.llm.corpus import deduplicate_by_key
from featureloom.llm.decontamination import measure_contamination
from featureloom.llm.kneser_ney import KneserNeyModel
from featureloom.llm.line_dedup import dedup_lines
from featureloom.llm.mixing import assign_cyclic_weights, plan_mixture
from featureloom.llm.passages import find_repeated_passages
from featureloom.llm.quality_classifier import classify_quality
from featureloom.llm.quality_rules import evaluate_quality
from featureloom.llm.simhash import find_near_duplicates
from featureloom.llm.token_counts import count_tokens
from featureloom.llm.warc import WarcArchive
from featureloom.sources.datasets import get_table_location
from featureloom.sources.scratch import create_scratch_dir

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(get_table_location(spark, data_dir, name).path)


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark, as counts of matched words and items."""
    report = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256")
    return report.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated", "n_near"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document log probabilities under a trigram model trained on 6/7 of the corpus and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = KneserNeyModel.train(
        docs.filter(~held_out), create_scratch_dir(spark, "language-model").path
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = dedup_lines(docs, removed_column="removed_lines")
    return cleaned.withColumn("n_removed", F.size("removed_lines").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, read every record back through the index, and return its metadata."""
    archive = WarcArchive.write(
        read_table(spark, data_dir, "pages"), create_scratch_dir(spark, "warc").path
    )
    size = F.octet_length("payload").cast("long").alias("payload_bytes")
    digest = F.sha2("payload", 256).alias("payload_digest")
    return archive.read().select("page_id", size, digest, "record_type", "refers_to")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on the labels of 4/5 of the corpus."""
    held_out = _in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = classify_quality(read_table(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a mixture with source weights cycling 1, 2, 3."""
    docs = deduplicate_by_key(read_table(spark, data_dir, "documents"))
    plan = plan_mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, its posterior quality from the rule votes, and whether it is kept."""
    scored = evaluate_quality(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "objections"
    )


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of text in an earlier document."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and its connected component, linking within Hamming distance 3."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
