"""Near-duplicate detection with SimHash, using anchor points for the neighbour search.

The anchors are the codewords of a covering code (Afrati et al., "Anchor-Points Algorithms for Hamming and
Edit Distances Using MapReduce", 2014). Every bit string has a home anchor within the covering radius, so
any string within the distance threshold of it lies within radius plus threshold of that anchor. Each string
is replicated to all anchors in that range, where it is compared with the strings that have that home anchor.

The code is the perfect 31-bit Hamming code, with 2 ** 26 anchors and radius 1. It is applied to each half
of a fingerprint with half the threshold, since one of the halves holds at most half the differing bits.
No pair is missed, and a threshold of 3 needs 32 replicas, where a code on all 64 bits would need thousands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.llm.corpus import prepare_documents
from featureloom.llm.joins import lookup, assign_tiles
from featureloom.llm.staging import stage
from featureloom.llm.union_find import find, union_find
from featureloom.operators.skew import HotKeys, salted_lookup_join
from featureloom.sources.files import Location
from featureloom.sources.scratch import temporary_dir

MAX_DISTANCE = 5

_CODE_BITS = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1
_HALF_BITS = 32
_TILE_SIDE = 1024
_SHINGLE_BATCH_SIZE = 1 << 15


def _compute_simhash(text: bytes, shingle_words: int, seed: int) -> np.int64:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def compute_fingerprints(
    docs: DataFrame, *, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Return ``doc_id`` and its 64-bit SimHash ``fingerprint`` as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles, counting duplicates
    and lowercasing A-Z. Text shorter than a shingle is treated as one shingle; text without words hashes to 0.
    """

    @F.arrow_udf("long")
    def simhash(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words, seed) for text in batch],
            pa.int64(),
        )

    return prepare_documents(docs).select(
        "doc_id", simhash(F.col("text").cast("binary")).alias("fingerprint")
    )


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome, the XOR of the 1-based positions of the set bits. It is 0 for an anchor."""
    syndrome = F.lit(0)
    for check_bit in range(_CHECK_BITS):
        parity_mask = sum(
            1 << position - 1
            for position in range(1, _CODE_BITS + 1)
            if position >> check_bit & 1
        )
        syndrome += F.bit_count(word.bitwiseAND(parity_mask)) % 2 * (1 << check_bit)
    return syndrome


def _flip_masks_by_syndrome(radius: int) -> Column:
    """Return, indexed by syndrome, all XOR masks of up to ``radius`` bits that turn a word into an anchor."""
    masks: list[list[int]] = [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(radius + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), weight):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << position - 1 for position in positions)
            )
    return F.from_json(F.lit(str(masks)), "array<array<long>>")


def _replicate_to_anchors(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Replicate ``node`` and ``fingerprint`` to every ``anchor`` in range of either half, with an ``is_home`` flag."""
    halves = [
        F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << _CODE_BITS) - 1)
        for shift in (0, _HALF_BITS)
    ]
    node_halves = nodes.select(
        "node", "fingerprint", F.posexplode(F.array(*halves)).alias("half", "word")
    )
    masks = _flip_masks_by_syndrome(_COVERING_RADIUS + max_distance // 2)[
        _syndrome(F.col("word"))
    ]
    return node_halves.withColumn("flip", F.explode_outer(masks)).select(
        "node",
        "fingerprint",
        F.expr("(word ^ flip) * 2 + half").alias("anchor"),
        (F.bit_count("flip") <= _COVERING_RADIUS).alias("is_home"),
    )


def _spanning_edges(
    adjacency: np.ndarray, home_nodes: np.ndarray, probe_nodes: np.ndarray
) -> Iterator[np.ndarray]:
    """For each connected component of ``adjacency``, yield edges from its other nodes to its smallest node."""
    unvisited_rows = adjacency.any(axis=1)
    while unvisited_rows.any():
        rows = np.flatnonzero(unvisited_rows)[:1]
        visited_columns = np.zeros(len(probe_nodes), bool)
        nodes = []
        while len(rows):
            unvisited_rows[rows] = False
            columns = adjacency[rows].any(axis=0) & ~visited_columns
            visited_columns |= columns
            nodes += [home_nodes[rows], probe_nodes[columns]]
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & unvisited_rows)
        component = np.unique(np.concatenate(nodes))
        yield np.stack([component[1:], np.full(len(component) - 1, component[0])])


def _build_edges(nodes: DataFrame, max_distance: int, work_dir: Location) -> DataFrame:
    """Build a sparse edge list with the same connected components as all node pairs within ``max_distance``."""
    replicas = _replicate_to_anchors(nodes, max_distance)
    counts = replicas.groupBy("anchor").agg(
        F.count_if("is_home").alias("residents"), F.count("*").alias("visitors")
    )
    candidates = lookup(
        replicas,
        stage(counts.filter("residents > 0 AND visitors > 1"), work_dir),
        ["anchor"],
    )
    # Emit home nodes on the probe side too, so that nodes with the same home anchor are compared with each other.
    sides = candidates.withColumn(
        "resides", F.explode(F.expr("if(is_home, array(true, false), array(false))"))
    )
    tile = assign_tiles(
        F.col("node"),
        F.col("resides"),
        F.col("residents"),
        F.col("visitors"),
        _TILE_SIDE,
    )
    members = F.collect_list(F.struct("node", "fingerprint", "resides")).alias(
        "members"
    )
    tiles = sides.withColumn("tile", tile).groupBy("anchor", "tile").agg(members)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for members in batch["members"]:
                node_ids, fingerprints, is_home = (
                    field.to_numpy(zero_copy_only=False)
                    for field in members.values.flatten()
                )
                distances = np.bitwise_count(
                    (fingerprints[is_home, None] ^ fingerprints[~is_home]).view(
                        np.uint64
                    )
                )
                edges += _spanning_edges(
                    (distances > 0) & (distances <= max_distance),
                    node_ids[is_home],
                    node_ids[~is_home],
                )
            if edges:
                yield pa.record_batch(
                    list(np.concatenate(edges, axis=1)), names=["one", "other"]
                )

    return tiles.select("members").mapInArrow(find_edges, "one long, other long")


def assign_components(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Add ``component_id`` to a table of unique ``doc_id`` and ``fingerprint``, which should be cheap to read twice.

    Fingerprints within Hamming distance ``max_distance`` are linked. A component's id is its smallest
    ``doc_id``. Identical fingerprints collapse into one node, and skewed anchors are split into tiles.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    with temporary_dir(fingerprints.sparkSession, "simhash") as work_dir:
        nodes = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
        nodes = stage(nodes, work_dir)
        components = find(
            nodes,
            union_find(_build_edges(nodes, max_distance, work_dir), work_dir),
            "node",
            "component_id",
        )
        duplicates = stage(
            components.filter("copies > 1 OR component_id != node").drop("node")
        )
    hot_keys = HotKeys.from_counts(duplicates, ["fingerprint"], "copies")
    joined = salted_lookup_join(
        fingerprints, duplicates, ["fingerprint"], "left", hot_keys
    )
    return joined.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` and ``component_id``.

    To deduplicate, keep the rows where ``doc_id`` equals ``component_id``. Empty and null texts have
    fingerprint 0 and are linked like any other. See :mod:`featureloom.llm` for how null and duplicate
    ids, extra columns and empty tables are handled.
    """
    return assign_components(
        stage(compute_fingerprints(docs, shingle_words=shingle_words)), max_distance
    )
