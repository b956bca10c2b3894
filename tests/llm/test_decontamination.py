import hashlib
import random
import re

from featureloom.llm import queries
from featureloom.llm.decontamination import measure_contamination
from featureloom.llm.positional_index import PositionalIndex
from tests.builders import read_table, make_df_from_ddl
from tests.comparison import assert_has_values, index_by_key, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    add_duplicate_and_null_ids,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_terms(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(texts, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_terms(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts:
        words, hit_positions, matched_item_ids = tokenize_terms(text), set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if ngram_item_ids := item_ids_by_ngram.get(
                    words[start : start + length]
                ):
                    hit_positions.update(range(start, start + length))
                    matched_item_ids |= ngram_item_ids
        item_ids = sorted(str(item_id) for item_id in matched_item_ids - {None})
        yield doc_id, item_ids, {
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "contaminated": bool(hit_positions),
        }


def test_contamination_matches_reference_on_edge_cases(spark):
    rng = random.Random(1)
    item, other_item, null_id_item = (generate_words(rng, 25) for _ in range(3))
    items = [
        (9, " ".join(item)),
        (10, " ".join(item[5:])),
        (3, " ".join(other_item)),
        (3, " ".join(other_item)),
    ]
    items += [
        (4, "two, words!"),
        (5, None),
        (6, "?!"),
        (7, "again " * 12),
        (8, "École"),
        (None, " ".join(null_id_item)),
    ]
    texts = [
        "Before: " + ", ".join(item).upper() + " after.",
        " ".join(item[:9]),
        " ".join(item[:5] + ["inserted"] + item[5:10]),
        " ".join(generate_words(rng, 30_000) + other_item[-10:]),
        " ".join(null_id_item[:10] + other_item[:10] * 2),
        *EDGE_CASE_TEXTS,
    ]
    rows_by_id = index_by_key(
        measure_contamination(
            add_duplicate_and_null_ids(make_documents_df(spark, texts)),
            make_df_from_ddl(spark, BENCHMARK_SCHEMA, items),
        ),
        "doc_id",
    )
    assert len(rows_by_id) == len(texts)
    for doc_id, item_ids, metrics in reference_contamination(enumerate(texts), items):
        assert_has_values(rows_by_id[doc_id], item_ids=item_ids, **metrics)
    assert rows_by_id[0]["item_ids"] == ["10", "9"]
    assert_has_values(rows_by_id[2], n_hit=0, n_near=11)


def test_proximity_search_respects_slack(spark, folder):
    texts = [
        "x red green blue",
        "red x green blue",
        "red x x green blue",
        "green red blue",
        "red green",
        "red green",
    ]
    PositionalIndex.build(make_documents_df(spark, texts), (folder / "index").path)
    phrases_df = make_df_from_ddl(
        spark,
        "phrase_id long, words array<string>",
        [(1, ["red", "green", "blue"]), (2, [])],
    )
    matches_df = PositionalIndex.open(spark, (folder / "index").path).search(
        phrases_df, slack=1
    )
    assert values(matches_df, "doc_id", "first", "last", "is_exact") == [
        (0, 1, 3, True),
        (1, 0, 3, False),
        (3, 0, 2, False),
    ]


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = measure_contamination(
        make_documents_df(spark, ["some text"]),
        make_df_from_ddl(spark, BENCHMARK_SCHEMA, []),
    )
    assert values(result_df, "n_words", "n_hit", "item_ids", "contaminated") == [
        (2, 0, [], False)
    ]


def test_contamination_matches_reference_on_sample_data(spark, small_data):
    rows_by_id = index_by_key(
        queries.benchmark_contamination(spark, small_data), "doc_id"
    )
    texts = [
        (row["doc_id"], row["text"]) for row in read_table(small_data, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_table(small_data, "benchmark")
    ]
    for doc_id, item_ids, metrics in reference_contamination(texts, items):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert_has_values(
            rows_by_id.pop(doc_id),
            n_items=len(item_ids),
            items_sha256=digest,
            **metrics,
        )
    assert not rows_by_id
