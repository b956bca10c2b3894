import random
import re
from fractions import Fraction

import pytest

from featureloom.llm import line_dedup
from featureloom.llm.line_dedup import LineSimilarity, dedup_lines
from featureloom.llm.staging import stage
from featureloom.session import configured
from tests.comparison import assert_has_values, index_by_key
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    make_documents_df,
    replace_random_words,
    generate_words,
    split,
    add_duplicate_and_null_ids,
)


def reference_line_dedup(texts):
    """Yield each deduplicated text and the indices of its removed lines, using all-pairs Jaccard similarity."""
    distinct_lines = list(
        dict.fromkeys(
            line for text in texts for line in (text or "").split("\n") if split(line)
        )
    )
    shingles = {
        line: {line[start : start + 8] for start in range(max(len(line) - 7, 1))}
        for line in distinct_lines
    }

    def are_similar(left, right):
        intersection_size = len(shingles[left] & shingles[right])
        return Fraction(
            intersection_size,
            len(shingles[left]) + len(shingles[right]) - intersection_size,
        ) >= Fraction(4, 5)

    cluster_by_line = reference_connected_components(distinct_lines, are_similar)
    seen_clusters = set()
    for text in texts:
        retained_lines, removed_indices = [], []
        for index, line in enumerate((text or "").split("\n")):
            if split(line) and cluster_by_line[line] in seen_clusters:
                removed_indices.append(index)
            else:
                retained_lines.append(line)
                seen_clusters.add(cluster_by_line.get(line))
        yield text and "\n".join(retained_lines), removed_indices


def test_dedup_matches_reference_on_edge_cases_and_skewed_buckets(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_TILE_SIDE", 16)
    rng = random.Random(1)
    frequent_line = generate_words(rng, 40)
    long_line = generate_words(rng, 8000)
    edit_chain = [generate_words(rng, 60)]
    for _ in range(8):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    # Two lines that are near-duplicates of each other, but not of the frequent line whose LSH buckets they share.
    outlier_line = replace_random_words(rng, frequent_line, 3)
    lines = (
        [frequent_line] * 30
        + [
            replace_random_words(rng, frequent_line, rng.randint(1, 4))
            for _ in range(120)
        ]
        + edit_chain
    )
    lines += [
        outlier_line,
        [*outlier_line, "more"],
        long_line,
        replace_random_words(rng, long_line, 50),
        *(generate_words(rng, 20) for _ in range(100)),
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "same\n\nsame\n \nsame.",
        "abcdefghijk",
        "abcdefghijkl",
        "ABCDEFGHIJ",
        "ABCDEFGHIJK",
    ]

    docs = add_duplicate_and_null_ids(make_documents_df(spark, texts))
    deduped_df = dedup_lines(docs, removed_column="gone")
    rows_by_id = index_by_key(deduped_df, "doc_id")
    assert deduped_df.columns == [*docs.columns, "gone"] and len(rows_by_id) == len(
        texts
    )
    for doc_id, (text, removed_indices) in enumerate(reference_line_dedup(texts)):
        assert_has_values(
            rows_by_id[doc_id], text=text, gone=removed_indices, lines="own lines"
        )
    row_at_threshold = rows_by_id[len(texts) - 3]
    row_below_threshold = rows_by_id[len(texts) - 1]
    assert (row_at_threshold["gone"], row_below_threshold["gone"]) == ([0], [])


def test_default_bands_have_high_recall_at_threshold():
    assert LineSimilarity().recall(0.8) > 0.99
    with pytest.raises(ValueError):
        LineSimilarity(threshold=0)


@pytest.mark.parametrize("bands", [10, 16])
def test_minhash_codegen_stays_below_jit_method_size_limit(spark, capsys, bands):
    lines_df = spark.range(3).selectExpr(
        "id AS line_id", "id + 1 AS copies", "repeat(string(id), 20) AS line"
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        line_dedup._minhash_signatures(lines_df, LineSimilarity(bands=bands)).explain(
            "codegen"
        )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_sketch_comparison_codegen_stays_below_jit_method_size_limit(
    spark, folder, capsys
):
    lines_df = spark.range(3).selectExpr(
        "id AS line_id", "repeat(string(id), 20) AS line"
    )
    sketches_df = stage(line_dedup._parity_sketches(lines_df, LineSimilarity()), folder)
    members_df = lines_df.selectExpr(
        "line_id",
        "0L AS bucket",
        "line_id AS root",
        "0L AS main",
        "2L AS strays",
        "3L AS size",
    )
    unresolved_df = stage(members_df, folder)
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        line_dedup._candidate_pairs(
            unresolved_df, sketches_df, LineSimilarity()
        ).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
