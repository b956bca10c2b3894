"""Tests for text quality signals, rule-based filtering and the quality classifier."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from featureloom.llm import queries
from featureloom.llm.quality_classifier import (
    RandomFourierFeatures,
    QualityClassifier,
    classify_quality,
    document_features,
    isotonic_fit,
)
from featureloom.llm.quality_rules import LabelModel, evaluate_quality
from tests.builders import read_table, make_df_from_ddl
from tests.comparison import assert_has_values, index_by_key, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    add_duplicate_and_null_ids,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_signals(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def generate_clean_and_corrupted_texts(count):
    """Return ``4 * count`` clean and ``count`` corrupted synthetic texts."""
    rng = random.Random(1)
    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: " | ".join(
            word.strip(".") for word in text.split() if len(word) > 3
        ),
    ]
    return [generate_prose(rng) for _ in range(4 * count)], [
        corruptions[i % 3](generate_prose(rng)) for i in range(count)
    ]


def test_rules_compute_signals_for_edge_cases_and_reject_corrupted_text(spark):
    clean, corrupted = generate_clean_and_corrupted_texts(15)
    exclamatory_text = clean[0].replace(" ", "!! ", 6)
    texts = [
        *clean,
        exclamatory_text,
        generate_prose(random.Random(2), 1500),
        *corrupted,
        *EDGE_CASE_TEXTS,
        "a b c a b c\na b\na b",
        "b a a",
        "a a a a",
    ]
    actual = index_by_key(
        evaluate_quality(add_duplicate_and_null_ids(make_documents_df(spark, texts))),
        "doc_id",
    )
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        assert_has_values(
            actual[doc_id],
            kept=doc_id < len(clean) + 2,
            **reference_quality_signals(text),
        )
    assert actual[len(clean)]["objections"] == ["outbursts"]


def test_rules_keep_every_document_in_clean_corpus(spark):
    assert set(
        values(
            evaluate_quality(
                make_documents_df(spark, generate_clean_and_corrupted_texts(10)[0])
            ),
            "kept",
        )
    ) == {True}


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(1)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def sample_votes(true_label):
        return [
            (
                0
                if rng.random() < 0.3
                else true_label if rng.random() < accuracy else -true_label
            )
            for accuracy in accuracies
        ]

    rows = [(sample_votes(1 if rng.random() < 0.7 else -1),) for _ in range(20_000)]
    model = LabelModel.fit(
        make_df_from_ddl(spark, "votes array<int>", rows), len(accuracies)
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.kinds[1] == pytest.approx(0.7, abs=0.02)


def test_rules_agree_with_labels_on_full_table(spark, medium_data):
    actual = index_by_key(queries.quality_verdicts(spark, medium_data), "doc_id")
    for row in read_table(medium_data, "documents"):
        assert_has_values(
            actual[row["doc_id"]], **reference_quality_signals(row["text"])
        )
    eligible_labels = [
        row
        for row in read_table(medium_data, "labels")
        if not actual[row["doc_id"]]["base_failed"]
    ]
    assert (
        np.mean(
            [actual[row["doc_id"]]["kept"] == row["quality"] for row in eligible_labels]
        )
        > 0.99
    )


def test_random_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    fourier_features = RandomFourierFeatures.draw(bandwidths, 20_000, seed=1)(
        pa.array(list(points))
    )[:, :-1]
    kernel = np.exp(-0.5 * (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2))
    assert fourier_features @ fourier_features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_fit_pools_adjacent_violators():
    xs, ys = isotonic_fit([(3, 0.2, 3), (1, 0.1, 1), (2, 0.6, 1), (4, 0.9, 1)])
    assert (xs.tolist(), ys.tolist()) == (
        pytest.approx([1, 2.75, 4]),
        pytest.approx([0.1, 0.3, 0.9]),
    )


def test_classifier_matches_closed_form_ridge_and_scores_edge_cases(spark):
    clean, corrupted = generate_clean_and_corrupted_texts(24)
    texts = [
        *clean,
        generate_prose(random.Random(2), 1500),
        *corrupted,
        *EDGE_CASE_TEXTS,
    ]
    labels_by_id = {
        doc_id: int(doc_id <= len(clean))
        for doc_id in range(0, len(clean) + len(corrupted), 2)
    }
    labels_df = make_df_from_ddl(
        spark,
        LABELS_SCHEMA,
        [*labels_by_id.items(), (0, 1), (1, None), (3, 7), (None, 0), (10**9, 0)],
    )
    features_df = document_features(
        add_duplicate_and_null_ids(make_documents_df(spark, texts))
    )
    model = QualityClassifier.fit(features_df, labels_df, ridge=0.1)

    features_by_id = index_by_key(features_df, "doc_id")
    design_matrix = model.lift(
        pa.array([features_by_id[doc_id]["features"] for doc_id in labels_by_id])
    )
    expected_weights = (
        design_matrix.T
        @ np.linalg.pinv(
            design_matrix @ design_matrix.T + 0.1 * np.eye(len(labels_by_id))
        )
        @ list(labels_by_id.values())
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)

    scores = dict(model.score(features_df).collect())
    assert len(scores) == len(texts) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert all(
        (scores[doc_id] > 0.5) == (doc_id <= len(clean))
        for doc_id in range(len(clean) + len(corrupted))
    )
    assert scores[texts.index(None)] == scores[texts.index("")]


@pytest.mark.parametrize("texts", [[], ["some text"]])
def test_classifier_returns_neutral_score_without_labels(spark, texts):
    assert values(
        classify_quality(
            make_documents_df(spark, texts), make_df_from_ddl(spark, LABELS_SCHEMA, [])
        ),
        "score",
    ) == [0.5] * len(texts)


def test_classifier_is_accurate_on_held_out_documents(spark, medium_data):
    actual = index_by_key(queries.quality_scores(spark, medium_data), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in actual.items()
    )
    held_out = [
        (actual[row["doc_id"]], row["quality"])
        for row in read_table(medium_data, "labels")
        if actual[row["doc_id"]]["held_out"]
    ]
    assert np.mean([row["predicted"] == quality for row, quality in held_out]) > 0.97
    assert np.mean([(row["score"] - quality) ** 2 for row, quality in held_out]) < 0.02
