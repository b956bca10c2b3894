import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from featureloom.llm import queries
from featureloom.llm.hash_arrays import MappedTable, Shard
from featureloom.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
)
from featureloom.llm.word_arrays import stable_argsort
from tests.builders import read_table
from tests.comparison import assert_has_values, index_by_key, get_single_row
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    split,
    add_duplicate_and_null_ids,
)

START, END = "<s>", "</s>"


class ReferenceKneserNeyModel:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.unigrams = Counter()
        raw_counts = Counter()
        for text in texts:
            tokens = [START, *split(text), END]
            self.unigrams.update(tokens[1:])
            raw_counts.update(
                tuple(tokens[end - n : end])
                for end in range(2, len(tokens) + 1)
                for n in range(1, min(order, end) + 1)
            )
        counts = Counter(ngram[1:] for ngram in raw_counts if len(ngram) > 1)
        counts.update(
            {
                ngram: count
                for ngram, count in raw_counts.items()
                if len(ngram) == order or ngram[0] == START
            }
        )
        counts_of_counts = Counter(
            (len(ngram), count) for ngram, count in counts.items()
        )
        self.discounts = {
            n: (0, *estimate_discounts([counts_of_counts[n, k] for k in (1, 2, 3, 4)]))
            for n in range(1, order + 1)
        }
        self.counts = counts
        self.totals = Counter()
        self.spare = defaultdict(float)
        for ngram, count in counts.items():
            self.totals[ngram[:-1]] += count
            self.spare[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.unigrams) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[ngram]
        context = ngram[:-1]
        if not self.totals[context]:
            return lower_order_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.spare[context] * lower_order_prob
        ) / self.totals[context]

    def describe(self, text):
        tokens = [START, *split(text), END]
        smoothed_total = self.unigrams.total() + len(self.unigrams) + 1
        ngrams = (
            tuple(tokens[max(end - self.order, 0) : end])
            for end in range(2, len(tokens) + 1)
        )
        return {
            "n_tokens": len(tokens) - 1,
            "n_known": sum(token in self.unigrams for token in tokens),
            "unigram_score": pytest.approx(
                sum(
                    math.log10((self.unigrams[token] + 1) / smoothed_total)
                    for token in tokens[1:]
                )
            ),
            "score": pytest.approx(
                sum(math.log10(self.probability(ngram)) for ngram in ngrams)
            ),
        }


def test_discounts_match_published_formula():
    assert estimate_discounts([100, 50, 30, 20]) == pytest.approx((0.5, 1.1, 3 - 4 / 3))
    assert (
        estimate_discounts([5, 0, 1, 1])
        == estimate_discounts([10, 1, 50, 1])
        == FALLBACK_DISCOUNTS
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(
        [" ".join(generate_words(random.Random(seed), 80)) for seed in range(20)], 3
    )
    for context in [(START,), (START, b"the"), (b"of", b"the"), (b"never", b"seen")]:
        assert sum(
            model.probability((*context, word)) for word in [*model.unigrams, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_on_edge_cases(spark, folder, order):
    rng = random.Random(order)
    train_texts = [
        " ".join(generate_words(rng, length)) for length in [20_000, *range(40)]
    ] + EDGE_CASE_TEXTS * 2
    texts = [*train_texts, *(" ".join(generate_words(rng, 50)) for _ in range(5))]
    KneserNeyModel.train(
        add_duplicate_and_null_ids(make_documents_df(spark, train_texts)),
        folder.path,
        order=order,
        shard_bytes=30_000,
    )
    model = KneserNeyModel.load(spark, folder.path)
    reference_model = ReferenceKneserNeyModel(train_texts, order)
    rows_by_id = index_by_key(
        model.score(add_duplicate_and_null_ids(make_documents_df(spark, texts))),
        "doc_id",
    )
    assert model.shards > 1 and len(rows_by_id) == len(texts)
    for doc_id, text in enumerate(texts):
        assert_has_values(rows_by_id[doc_id], **reference_model.describe(text))
    with pytest.raises(FileExistsError):
        KneserNeyModel.train(make_documents_df(spark, []), folder.path)


def test_relocated_model_scores_match_reference_on_local_and_hadoop_filesystems(
    spark, tmp_path
):
    texts = [" ".join(generate_words(random.Random(seed), 40)) for seed in range(5)]
    docs = make_documents_df(spark, texts)
    reference_model = ReferenceKneserNeyModel(texts, 2)
    KneserNeyModel.train(docs, str(tmp_path / "trained"), order=2)
    (tmp_path / "trained").rename(tmp_path / "released")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./store", tmp_path.as_uri()
    )
    for path in (str(tmp_path / "released"), "viewfs://models/store/released"):
        rows_by_id = index_by_key(
            KneserNeyModel.load(spark, path).score(docs), "doc_id"
        )
        for doc_id, text in enumerate(texts):
            assert_has_values(rows_by_id[doc_id], **reference_model.describe(text))


def test_train_and_score_handle_empty_input(spark, folder):
    model = KneserNeyModel.train(make_documents_df(spark, []), folder.path, order=2)
    assert_has_values(
        get_single_row(model.score(make_documents_df(spark, ["some text"]))),
        n_tokens=3,
        n_known=0,
        score=0,
        perplexity=1,
    )
    assert model.score(make_documents_df(spark, [])).isEmpty()


def test_scores_match_reference_on_sample_data(spark, small_data):
    texts = {row["doc_id"]: row["text"] for row in read_table(small_data, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference_model = ReferenceKneserNeyModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    rows_by_id = index_by_key(
        queries.language_model_scores(spark, small_data).withColumnRenamed(
            "base_score", "unigram_score"
        ),
        "doc_id",
    )
    for doc_id, text in texts.items():
        assert_has_values(
            rows_by_id[doc_id],
            held_out=doc_id in held_out_ids,
            train_tokens=reference_model.unigrams.total(),
            **reference_model.describe(text),
        )


@pytest.mark.parametrize("whole_keys", [False, True])
@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_mapped_table_returns_stored_counts_and_zero_for_missing_keys(
    tmp_path, size, whole_keys
):
    rng = np.random.default_rng(size)
    stored_keys = rng.integers(2**64, size=size, dtype=np.uint64)
    missing_keys = rng.integers(2**64, size=999, dtype=np.uint64)
    counts = rng.integers(1, 40, size=(2, size)) ** 9
    for shard in range(3):
        shard_mask = stored_keys % np.uint64(3) == shard
        Shard.build(
            stored_keys[shard_mask],
            counts.compress(shard_mask, axis=1),
            whole_keys=whole_keys,
        ).write(tmp_path.as_uri(), shard)
    table = MappedTable(str(tmp_path), 3, 2)
    assert (table.get(stored_keys) == counts.T).all()
    assert not table.get(missing_keys).any()


def test_scoring_deduplicates_word_lookups_and_count_rows(spark, folder, monkeypatch):
    text = " ".join(["one", "two", "three"] * 1000)
    docs = make_documents_df(spark, [text])
    captured_funcs = []
    lookup_sizes = []
    model = KneserNeyModel.train(docs, folder.path, order=2)
    original_map_in_arrow = type(docs).mapInArrow
    original_coded = MappedTable.coded

    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    def spy_coded(table, hashes):
        rows, codes = original_coded(table, hashes)
        lookup_sizes.append((len(hashes), len(rows)))
        return rows, codes

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(MappedTable, "coded", spy_coded)
    model.score(docs)
    (scores,) = captured_funcs[0]([pa.record_batch({"doc_id": [0], "text": [text]})])
    assert_has_values(
        scores.to_pylist()[0], **ReferenceKneserNeyModel([text], 2).describe(text)
    )
    assert [num_keys for num_keys, _ in lookup_sizes] == [4, 5, 3001] and max(
        num_rows for _, num_rows in lookup_sizes
    ) < 10


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("mask", [2**64 - 1, 2**63 + 7, 255, 0])
def test_stable_argsort_matches_numpy_for_masked_keys(size, mask):
    keys = np.random.default_rng(size).integers(
        2**64, size=size, dtype=np.uint64
    ) & np.uint64(mask)
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()
