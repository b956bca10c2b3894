import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from featureloom.llm.staging import stage
from tests.builders import make_df_from_ddl
from tests.comparison import index_by_key, records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    generate_prose,
    add_duplicate_and_null_ids,
)

BENCHMARK_ITEM = " ".join(generate_words(random.Random(0), 20))


@pytest.fixture
def data_dir(spark, folder):
    make_df_from_ddl(
        spark, "item_id long, text string", [(1, BENCHMARK_ITEM), (None, None)]
    ).write.parquet((folder / "benchmark.parquet").path)
    return folder.path


def add_char_counts(docs):
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def test_pipeline_applies_all_stages(spark, folder, data_dir):
    rng = random.Random(1)
    clean_texts = [generate_prose(rng) for _ in range(30)]
    footer = generate_prose(rng, 1)
    rejected_texts = {
        # Synthetic low-quality text: prose with its spaces replaced by markup.
        "junk": generate_prose(rng).replace(" ", "### "),
        "rewrapped": clean_texts[0].replace("\n", " "),
        "leak": f"{generate_prose(rng)}\n{BENCHMARK_ITEM}.",
    }
    texts = [
        *clean_texts[:-2],
        *(f"{text}\n{footer}" for text in clean_texts[-2:]),
        *rejected_texts.values(),
        *EDGE_CASE_TEXTS,
    ]
    docs = add_char_counts(add_duplicate_and_null_ids(make_documents_df(spark, texts)))
    docs.write.parquet((folder / "documents.parquet").path)
    mixture_df = corpus_pipeline.run(spark, data_dir)
    rows_by_id = index_by_key(mixture_df, "doc_id")
    assert mixture_df.columns == [*docs.columns, "epoch"]
    assert {doc_id: row["text"] for doc_id, row in rows_by_id.items()} == dict(
        enumerate([*texts[:29], clean_texts[29]])
    )
    assert all(
        row["n_chars"] == len(row["text"]) and row["doc"] == "own doc"
        for row in rows_by_id.values()
    )


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_rules", {0: "long", 1: "long"}),
        ("line_dedup", {0: "long", 1: "", 2: None, 3: ""}),
        ("simhash_near_dedup", {0: "long", 2: None}),
        ("benchmark_decontamination", {0: "long", 1: "long", 2: None, 3: ""}),
        ("source_mixing", {0: "long", 1: "long", 2: None, 3: ""}),
    ],
)
def test_each_stage_handles_edge_cases(spark, data_dir, name, staying):
    long_text = generate_prose(random.Random(1), 800)
    docs = add_char_counts(
        add_duplicate_and_null_ids(
            make_documents_df(spark, [long_text, long_text, None, ""])
        )
    )
    result_df = stage(dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir))
    assert result_df.dtypes[: len(docs.columns)] == docs.dtypes
    actual = sorted(
        (row["doc_id"], "long" if row["text"] == long_text else row["text"])
        for row in records(result_df)
    )
    assert actual == list(staying.items())


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, data_dir, name, apply):
    assert stage(
        apply(spark, add_char_counts(make_documents_df(spark, [])), data_dir)
    ).isEmpty(), name
