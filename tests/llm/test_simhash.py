import random

import pytest
import xxhash

from featureloom.llm import queries, simhash
from featureloom.llm.simhash import assign_components, find_near_duplicates
from tests.builders import read_table, make_df_from_ddl
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    make_documents_df,
    replace_random_words,
    generate_words,
    split,
    add_duplicate_and_null_ids,
)


def by_counting_bits(text):
    words = split(text)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash_components(fingerprints, max_distance=3, spell=signed):
    component_ids = reference_connected_components(
        sorted(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    return [
        {
            "doc_id": doc_id,
            "fingerprint": spell(bits),
            "component_id": component_ids[doc_id],
        }
        for doc_id, bits in fingerprints.items()
    ]


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_assign_components_matches_brute_force(
    spark, tiny_slices, monkeypatch, max_distance
):
    monkeypatch.setattr(simhash, "_TILE_SIDE", 16)
    rng = random.Random(max_distance)

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    center = rng.getrandbits(64)
    bases = [rng.getrandbits(64) for _ in range(200)]
    dense_cluster = [center] * 40 + [
        flip_random_bits(center, rng.randint(1, 6)) for _ in range(120)
    ]
    boundary_neighbors = [
        flip_random_bits(base, max_distance + (i % 4 == 0))
        for i, base in enumerate(bases)
    ]
    all_fingerprints = [
        *dense_cluster,
        *bases,
        *boundary_neighbors,
        0,
        1 << 63,
        1 << 31,
        2**64 - 1,
        2**64 - 2,
    ]
    fingerprints = dict(enumerate(rng.sample(all_fingerprints, len(all_fingerprints))))
    fingerprints_df = make_df_from_ddl(
        spark,
        "doc_id long, fingerprint long",
        [(doc_id, signed(bits)) for doc_id, bits in fingerprints.items()],
    )
    assert_same_rows(
        assign_components(fingerprints_df, max_distance),
        reference_simhash_components(fingerprints, max_distance),
    )


def test_near_duplicates_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    words = generate_words(rng, 40_000)
    texts = [
        " ".join(words),
        " ".join(replace_random_words(rng, words, 5)).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    expected = reference_simhash_components(
        dict(enumerate(map(by_counting_bits, texts)))
    )
    assert expected[1]["component_id"] == 0
    assert_same_rows(
        find_near_duplicates(
            add_duplicate_and_null_ids(make_documents_df(spark, texts))
        ),
        expected,
    )


def test_simhash_groups_match_brute_force_on_full_table(spark, small_data):
    fingerprints = {
        row["doc_id"]: by_counting_bits(row["text"])
        for row in read_table(small_data, "documents")
    }
    assert_same_rows(
        queries.simhash_groups(spark, small_data),
        reference_simhash_components(fingerprints, spell="{:016x}".format),
    )
