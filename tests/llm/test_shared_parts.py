"""Tests for helpers shared by multiple operators."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featureloom.llm import joins
from featureloom.llm.blocks import decode_blocks, encode_blocks
from featureloom.llm.corpus import prepare_documents, exclude_documents
from featureloom.llm.union_find import union_find
from featureloom.llm.word_arrays import hash_tokens
from tests.builders import make_df_from_ddl
from tests.comparison import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    make_documents_df,
    split,
    add_duplicate_and_null_ids,
)


def test_documents_are_deduplicated_by_id(spark):
    docs_df = add_duplicate_and_null_ids(make_documents_df(spark, ["kept", None]))
    assert values(prepare_documents(docs_df), "doc_id", "text") == [
        (0, "kept"),
        (1, ""),
    ]
    remaining_df = exclude_documents(
        docs_df, make_df_from_ddl(spark, "doc_id long", [(1,)])
    )
    assert remaining_df.collect() == docs_df.filter(
        "doc_id = 0 AND text IS NOT NULL"
    ).take(1)


def test_salted_join_fallback_matches_broadcast_join(spark, tiny_slices, monkeypatch):
    skewed_df = spark.range(200).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 200, 3).selectExpr("id AS key", "string(id) AS name")
    broadcast_rows = values(
        joins.lookup(skewed_df, lookup_df, ["key"], "left"), "id", "name"
    )
    monkeypatch.setattr(joins, "_MAX_BROADCAST_BYTES", 100)
    salted_df = joins.lookup(skewed_df, lookup_df, ["key"], "left")
    assert "_salt" in salted_df._jdf.queryExecution().analyzed().toString()
    assert values(salted_df, "id", "name") == broadcast_rows


def test_each_left_right_pair_shares_exactly_one_tile(spark):
    tile = joins.assign_tiles(F.col("id"), F.col("id") < 30, F.lit(30), F.lit(50), 8)
    assignments = spark.range(80).select("id", tile).collect()
    pair_counts = Counter(
        (left_id, right_id)
        for (left_id, left_tile), (right_id, right_tile) in product(
            assignments, assignments
        )
        if left_id < 30 <= right_id and left_tile == right_tile
    )
    assert pair_counts == Counter(product(range(30), range(30, 80)))
    assert max(Counter(tile for _, tile in assignments).values()) < 30


@pytest.mark.parametrize("size", [0, 40])
def test_union_find_matches_brute_force(spark, folder, size):
    rng = random.Random(1)
    path_edges = list(pairwise(rng.sample(range(100, 100 + size), size)))
    star_edges = [(300, leaf) for leaf in range(280, 280 + size)]
    edges = (
        path_edges
        + star_edges
        + [(rng.randrange(-30, 30), rng.randrange(-30, 30)) for _ in range(size)] * 2
    )
    undirected_edges = {frozenset(edge) for edge in edges}
    expected = reference_connected_components(
        sorted(set(sum(edges, ()))),
        lambda *endpoints: frozenset(endpoints) in undirected_edges,
    )
    actual = union_find(
        make_df_from_ddl(spark, "a long, b long", edges), folder
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_token_hashes_are_consistent_and_collision_free():
    rng = random.Random(2)
    # Synthetic words that differ only in length, in a single byte or in the order of their halves.
    words = [
        "".join(rng.choices("aA\x00", k=rng.randint(1, 26))) for _ in range(40_000)
    ]
    all_texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        " ".join(words),
        "aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa .",
        "z" * 999,
    ]
    hashes, lengths = hash_tokens(pa.array(all_texts))
    tokens = [token for text in all_texts for token in [*split(text), b""]]
    assert lengths.tolist() == [len(split(text)) + 1 for text in all_texts]
    assert (
        len(set(zip(tokens, hashes.tolist(), strict=True)))
        == len(set(tokens))
        == len(set(hashes.tolist()))
    )


def test_block_encoding_round_trips_across_value_ranges():
    narrow = np.array([[1, 0, 256], [0, 0, 0]])
    wide = np.array([[-1, 2**63 - 1, 7], [2**40, 0, -(2**63)]])
    order = np.array([2, 0, 1])
    starts = np.array([0, 1])
    arrays = [narrow, wide, narrow * 0, -narrow.astype(np.int32), narrow > 0]
    blocks = [
        block for array in arrays for block in encode_blocks(array, order, starts)
    ]
    assert (
        decode_blocks(blocks, 2) == np.hstack([array[:, order] for array in arrays])
    ).all()
    assert decode_blocks(
        encode_blocks(narrow[:, :0], order[:0], starts[:0]), 2
    ).shape == (2, 0)
