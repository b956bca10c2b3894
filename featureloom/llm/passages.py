"""Detect exact and near-duplicate passages copied from earlier documents, using collinear chaining.

1. Every word k-mer that occurs more than once is a seed. Each occurrence of a seed is matched with its first
   occurrence, so a passage in a million documents produces only a million matches.
2. The matches of each document pair are chained with a gap penalty.
3. Each chain is aligned on excerpts of both texts and extended outwards. The excerpts are widened for as long as
   the alignment gets close to their boundaries. Its maximal-scoring segments are the passages.
4. A seed's first occurrence may be a fragment that masks a longer copy between two later documents. Passage-length
   windows that start in a chain but are not explained by it are therefore joined in a second step.
5. Fragments can also mask an edited copy. Each seed not yet covered by a passage is compared with all its
   earlier occurrences until one yields a passage. Occurrences of a frequent seed are compared only if they
   share words that could start or end a passage, which avoids an all-pairs comparison for common lines.

Words are split on ASCII whitespace and compared after ASCII lowercasing.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from featureloom.functions.evaluation import build_struct, evaluate_once
from featureloom.llm.blocks import decode_blocks, encode_blocks
from featureloom.llm.chaining import (
    EXTENSION_WORDS,
    Match,
    Passage,
    align,
    find_maximal_segments,
    find_collinear_chains,
    merge_diagonals,
)
from featureloom.llm.corpus import pack_documents, prepare_documents, unpack_documents
from featureloom.llm.joins import lookup
from featureloom.llm.staging import stage
from featureloom.llm.text import WORD_PATTERN, words
from featureloom.llm.word_arrays import (
    CHUNK_BYTES,
    split_batches,
    is_first_occurrence,
    is_run_start,
    hash_sequences,
    hash_tokens,
    find_token_spans,
    factorize,
)
from featureloom.operators.skew import HotKeys, salted_lookup_join
from featureloom.sources.files import Location
from featureloom.sources.scratch import temporary_dir

_EXCERPTS_PER_BUNDLE = 256
_KMERS_PER_BUCKET = 1_000_000
_MAX_INLINE_OCCURRENCES = 4
_TILE_SIDE = 4096
_SAMPLES_PER_TILE = 64
_COMMON_END_MIN_SAMPLES = 16
_MAX_COMMON_ENDS = 1 << 18
_WORD_PAIR_SLOTS = 4096
_BYTES_PER_WORD = 6
_SMALL_CHUNK_BYTES = 1 << 20
_MIN_PASS_WORDS = 50_000_000
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_LONG = pa.int64()
_WINDOW_FIELDS = [
    ("seed", _LONG),
    ("position", _LONG),
    ("reach", _LONG),
    ("is_open", pa.bool_()),
    ("period", _LONG),
]
_PASSAGE_FIELDS = [
    (name, pa.float64() if name == "similarity" else _LONG) for name in Passage._fields
]
_PAIR_FIELDS = [("doc_id", _LONG), ("source_doc_id", _LONG)]
_MATCHES_SCHEMA = pa.schema(
    [*_PAIR_FIELDS, ("x", _LONG), ("y", _LONG), ("reach", _LONG)]
)
_SEEDS_SCHEMA = pa.schema(
    [*_MATCHES_SCHEMA, ("seed", _LONG), ("has_strays", pa.bool_())]
)
_BLOCKS_SCHEMA = pa.schema([("bucket", _LONG), ("block", pa.binary())])
_MEMBER_FIELDS = [
    ("seed", _LONG),
    ("doc_id", _LONG),
    ("position", _LONG),
    ("is_open", pa.bool_()),
]
_ENDS_SCHEMA = pa.schema(
    [*_MEMBER_FIELDS, ("low", _LONG), ("high", _LONG), ("group", _LONG)]
)
_PASSAGES_SCHEMA = pa.schema([*_PAIR_FIELDS, *_PASSAGE_FIELDS])
_CHAINS_SCHEMA = pa.schema(
    [
        *_PAIR_FIELDS,
        *_PASSAGE_FIELDS[:4],
        ("last_seed", _LONG),
        ("runs", pa.list_(pa.list_(_LONG))),
    ]
)
_PARTNERS_SCHEMA = pa.schema(
    [*_PAIR_FIELDS, ("x", _LONG), ("y", _LONG), *_PASSAGE_FIELDS]
)
_ALIGNMENT_RESULT_FIELDS = [
    ("passages", pa.list_(pa.struct(_PASSAGE_FIELDS))),
    ("seeds", pa.list_(pa.struct(_WINDOW_FIELDS))),
]
_ALIGNED_SCHEMA = pa.schema(
    [
        *_PAIR_FIELDS,
        *_ALIGNMENT_RESULT_FIELDS,
        ("wider", pa.struct([*_CHAINS_SCHEMA, ("chain_id", _LONG)])),
    ]
)


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds and search parameters for repeated passage detection.

    Attributes:
        min_words: Minimum passage length in words.
        min_similarity: Minimum ratio of matching words to matches plus edits.
        seed_words: Seed (k-mer) length in words.
        gap_cost: Chaining penalty for each word between consecutive matches, in either text.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 8
    gap_cost: float = 0.1

    def __post_init__(self) -> None:
        if not 0 < self.seed_words <= self.min_words or not 0 < self.min_similarity < 1:
            raise ValueError(f"invalid passage rule: {self}")

    @property
    def edit_cost(self) -> float:
        """Penalty per edit, in matches, such that a segment scores at least zero iff it meets ``min_similarity``."""
        return self.min_similarity / (1 - self.min_similarity)

    @cached_property
    def end_words(self) -> int:
        """Minimum number of matching words at each end of a passage. With fewer, trimming would raise its score."""
        return min(int(round(self.edit_cost, 9)) + 1, self.seed_words)


def _window_hashes(
    tokens: tuple[np.ndarray, np.ndarray], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the window hash, row index, position and remaining word count for each token from :func:`hash_tokens`."""
    token_hashes, lengths = tokens
    hashes = token_hashes = np.concatenate(
        [token_hashes, np.zeros(width - 1, np.uint64)]
    )
    for bit in reversed(range(width.bit_length() - 1)):
        half = width >> (bit + 1)
        hashes = (
            hashes[:-half] * np.uint64(pow(int(_HASH_BASE), half, 1 << 64))
            + hashes[half:]
        )
        if width >> bit & 1:
            hashes = hashes[:-1] * _HASH_BASE + token_hashes[2 * half :]
    rows = np.repeat(np.arange(len(lengths)), lengths)
    positions = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return (
        hashes.view(np.int64),
        rows,
        positions,
        np.repeat(lengths - 1, lengths) - positions,
    )


def _collapse_nearby_seeds(
    rows: np.ndarray, hashes: np.ndarray, positions: np.ndarray, max_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse nearby repeats of a seed within a text into the first, so that repetitive text yields few seeds.

    Returns the indices of the remaining seeds, ordered by text, and the distance from each to its last repeat.
    """
    order = np.lexsort((hashes, rows))
    is_first = is_run_start(rows[order], hashes[order])
    is_first[1:] |= np.diff(positions[order]) > max_gap
    first_idx = order[is_first]
    last_idx = order[np.roll(is_first, -1)]
    return first_idx, positions[last_idx] - positions[first_idx]


def _collapse_periodic_seeds(
    rows: np.ndarray,
    hashes: np.ndarray,
    positions: np.ndarray,
    is_open: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`_collapse_nearby_seeds`, but for evenly spaced windows that are adjacent or overlap.

    The period of such windows determines all the text they span. Also returns whether any of the collapsed
    windows is open (not covered by a passage), and their period.
    """
    order = np.lexsort((hashes, rows))
    steps = np.diff(positions[order], prepend=0)
    is_first = is_run_start(rows[order], hashes[order]) | (steps > width)
    is_first[1:] |= ~is_first[:-1] & (steps[1:] != steps[:-1])
    is_last = np.roll(is_first, -1)
    reach = positions[order[is_last]] - positions[order[is_first]]
    any_open = np.logical_or.reduceat(is_open[order], np.flatnonzero(is_first))
    return order[is_first], reach, any_open, np.where(reach > 0, steps[is_last], width)


def _encode_bucket_blocks(
    bucket_ids: np.ndarray, columns: list[np.ndarray], num_buckets: int
) -> pa.RecordBatch:
    """Encode the rows of ``columns`` as one block per bucket, dropping rows whose bucket id is ``num_buckets``."""
    bucket_ids = bucket_ids.astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")[
        : np.count_nonzero(bucket_ids < num_buckets)
    ]
    starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    return pa.record_batch(
        [bucket_ids[order[starts]].tolist(), encode_blocks(columns, order, starts)],
        schema=_BLOCKS_SCHEMA,
    )


def _bucket_count(rows: DataFrame, num_kmers: int) -> int:
    return num_kmers // _KMERS_PER_BUCKET + int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _is_repeated(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once."""
    # Sorting finds the duplicate values quickly; only hashes that share a slot with one need an exact comparison.
    sorted_hashes = np.sort(hashes)
    is_occupied = np.zeros(1 << len(hashes).bit_length(), bool)
    is_occupied[
        sorted_hashes[~is_run_start(sorted_hashes)] & (len(is_occupied) - 1)
    ] = True
    candidate_idx = np.flatnonzero(is_occupied[hashes & (len(is_occupied) - 1)])
    codes = factorize(hashes[candidate_idx])
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[candidate_idx] = np.bincount(codes)[codes] > 1
    return is_repeated


def _partition_kmers(
    chunk: pa.RecordBatch, num_buckets: int, rule: PassageConfig
) -> pa.RecordBatch:
    """Hash-partition the documents' k-mers into buckets and encode them with :func:`_encode_bucket_blocks`."""
    chunk = chunk.sort_by("doc_id")
    hashes, rows, positions, words_left = _window_hashes(
        hash_tokens(chunk["text"]), rule.seed_words
    )
    is_complete = words_left >= rule.seed_words
    repeat_idx = np.flatnonzero(_is_repeated(hashes) & is_complete)
    first_idx, reaches = _collapse_nearby_seeds(
        rows[repeat_idx], hashes[repeat_idx], positions[repeat_idx], rule.min_words
    )
    first_idx = repeat_idx[first_idx]
    reach = np.zeros(len(hashes), np.int32)
    codes, (is_frequent, is_scattered) = factorize(hashes[first_idx]), np.zeros(
        (2, len(hashes)), bool
    )
    reach[first_idx], is_frequent[first_idx] = (
        reaches,
        np.bincount(codes)[codes] > _MAX_INLINE_OCCURRENCES,
    )
    # To avoid skew, only a frequent k-mer's first and last occurrences go to its hash bucket; the rest are scattered.
    is_scattered[first_idx] = (
        is_frequent[first_idx]
        & ~is_first_occurrence(codes)
        & ~is_first_occurrence(factorize(codes[::-1]))[::-1]
    )
    bucket_ids = (hashes >> 32).astype(np.uint32) % np.uint32(num_buckets)
    first_bucket_ids = np.where(
        is_scattered[first_idx], first_idx % num_buckets, bucket_ids[first_idx]
    )
    bucket_ids[~is_complete], bucket_ids[repeat_idx], bucket_ids[first_idx] = (
        num_buckets,
        num_buckets,
        first_bucket_ids,
    )
    columns = [
        chunk["doc_id"].to_numpy()[rows],
        hashes,
        positions,
        reach,
        is_frequent,
        is_scattered,
    ]
    return _encode_bucket_blocks(bucket_ids, columns, num_buckets)


def _find_repeated_kmers(bucket: pa.Table) -> pa.Table:
    """Compute the :func:`_find_seeds` rows for one bucket from :func:`_partition_kmers`."""
    _, hashes, *_, is_scattered = columns = decode_blocks(
        bucket["block"].to_pylist(), 6
    )
    candidate_idx = np.flatnonzero(_is_repeated(hashes) | (is_scattered > 0))
    doc_ids, hashes, positions, reach, is_frequent, is_scattered = columns.take(
        candidate_idx, axis=1
    )
    codes, is_scattered, int64_max = (
        factorize(hashes),
        is_scattered > 0,
        np.iinfo(np.int64).max,
    )

    def min_per_kmer(values: np.ndarray) -> np.ndarray:
        min_by_code = np.full(len(codes), int64_max)
        np.minimum.at(min_by_code, codes, values)
        return min_by_code[codes]

    source_ids = min_per_kmer(doc_ids)
    ys = min_per_kmer(np.where(doc_ids == source_ids, positions, int64_max))
    is_shared = np.bincount(codes, doc_ids > source_ids)[codes] > 0
    is_later = (doc_ids > source_ids) | (positions > ys) | (reach > 0)
    source_ids, ys = (
        pa.array(column, mask=is_scattered) for column in (source_ids, ys)
    )
    seeds = pa.table(
        [
            doc_ids,
            source_ids,
            positions,
            ys,
            reach,
            hashes,
            (is_frequent > 0) & ~is_scattered,
        ],
        schema=_SEEDS_SCHEMA,
    )
    return seeds.filter(is_scattered | (is_shared & is_later))


def _find_seeds(docs: DataFrame, corpus_words: int, rule: PassageConfig) -> DataFrame:
    """Find the repeat occurrences of all k-mers shared between documents.

    K-mers are shuffled in compressed blocks, so only the repeats are materialized as rows. Each is at position
    ``x`` in its document and first occurs at ``y`` in ``source_doc_id``. Those two columns are null for scattered
    occurrences; if their k-mer is shared, a row with ``has_strays`` set provides the values.
    """
    num_buckets = _bucket_count(docs, corpus_words)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _partition_kmers(chunk, num_buckets, rule)
            for chunk in split_batches(batches)
        )

    blocks = docs.mapInArrow(partition_batches, from_arrow_schema(_BLOCKS_SCHEMA))
    return blocks.groupBy("bucket").applyInArrow(
        _find_repeated_kmers, from_arrow_schema(_SEEDS_SCHEMA)
    )


def _resolve_seed_matches(seeds: DataFrame, work: Location) -> DataFrame:
    """Fill in the first occurrence for the scattered rows of the staged ``seeds``."""
    source_cols = ("source_doc_id", "y")
    first_occurrences = stage(
        seeds.where("has_strays").select("seed", *source_cols).distinct(), work
    )
    resolved = stage(
        lookup(
            seeds.where("y IS NULL").drop("has_strays", *source_cols),
            first_occurrences,
            ["seed"],
        ),
        work,
    )
    return seeds.where("y IS NOT NULL").drop("has_strays").unionByName(resolved)


def _window_matches(seeds: DataFrame, work: Location) -> DataFrame:
    """Match open windows to their first occurrences and collect the sorted ``matches`` per document and source.

    A document's positions are partitioned among its sources, so no list is longer than the document.
    Each match includes its ``period`` and the ``common_reach`` of both occurrences.
    """
    match_fields = {
        "x": F.col("position"),
        "y": F.col("first.position"),
        "reach": F.col("reach"),
        "period": F.col("period"),
        "common_reach": F.expr(
            "if(period = first.period, least(reach, -first.minus_reach), 0)"
        ),
    }
    seed_stats = seeds.groupBy("seed").agg(
        F.min(
            F.struct(
                "doc_id", "position", (-F.col("reach")).alias("minus_reach"), "period"
            )
        ).alias("first"),
        F.max(F.when(F.col("is_open"), F.col("doc_id"))).alias("last_doc_id"),
        F.count("*").alias("occurrences"),
    )
    shared_seeds = stage(
        seed_stats.where("first.doc_id < last_doc_id").drop("last_doc_id"), work
    )
    hot_keys = HotKeys.from_counts(shared_seeds, ["seed"], "occurrences")
    matched = salted_lookup_join(
        seeds.where("is_open").drop("is_open"),
        shared_seeds.drop("occurrences"),
        ["seed"],
        "inner",
        hot_keys,
    )
    repeats = matched.where(
        "doc_id != first.doc_id OR position != first.position OR reach > 0"
    )
    by_pair = repeats.groupBy("doc_id", F.col("first.doc_id").alias("source_doc_id"))
    return by_pair.agg(
        F.sort_array(F.collect_list(build_struct(match_fields))).alias("matches")
    )


def _iter_document_pairs(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield both document ids and one list per match field for each row of :func:`_window_matches`."""
    columns = [column.to_numpy() for column in batch["matches"].flatten().flatten()]
    bounds = pairwise(np.cumsum([0, *batch["matches"].value_lengths().to_numpy()]))
    for doc_id, source_id, (start, end) in zip(
        batch["doc_id"].to_pylist(), batch["source_doc_id"].to_pylist(), bounds
    ):
        yield doc_id, source_id, *(column[start:end].tolist() for column in columns)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _iter_chain_rows(matches: pa.Table, rule: PassageConfig) -> Iterator[tuple]:
    """Yield the :func:`_build_chains` rows for a set of documents, given all of their ``matches``."""
    margin = max(rule.min_words, EXTENSION_WORDS + 2 * rule.seed_words)
    doc_ids, source_ids, xs, *_ = columns = [
        matches[name].to_numpy() for name in _MATCHES_SCHEMA.names
    ]
    order = np.lexsort((xs.astype(np.min_scalar_type(xs.max())), source_ids, doc_ids))
    doc_ids, source_ids, xs, ys, reaches = (column[order] for column in columns)
    run_starts = np.flatnonzero(
        is_run_start(doc_ids, source_ids, xs - ys)
        | (np.diff(xs, prepend=0) > rule.min_words)
    )
    all_runs = np.column_stack(
        [
            xs[run_starts],
            ys[run_starts],
            np.maximum.reduceat(xs, run_starts) - xs[run_starts],
        ]
    )
    doc_ids = doc_ids[run_starts]
    source_ids = source_ids[run_starts]
    last_positions = np.maximum.reduceat(xs + reaches, run_starts)
    for low, high in pairwise(
        [*np.flatnonzero(is_run_start(doc_ids, source_ids)).tolist(), len(run_starts)]
    ):
        last_seed_by_run = dict(
            zip(
                map(tuple, all_runs[low:high].tolist()),
                last_positions[low:high].tolist(),
            )
        )
        for runs in find_collinear_chains(
            list(last_seed_by_run), rule.seed_words, rule.gap_cost, 2 * rule.min_words
        ):
            end = max(map(last_seed_by_run.get, runs)) + margin
            start, source_start = max(runs[0][0] - margin, 0), max(
                runs[0][1] - margin, 0
            )
            source_end = end - runs[-1][0] + runs[-1][1]
            relative_runs = [
                [x - start, y - source_start, length] for x, y, length in runs
            ]
            yield doc_ids.item(low), source_ids.item(
                low
            ), start, end, source_start, source_end, end - margin, relative_runs


def _build_chains(matches: DataFrame, max_rows: int, rule: PassageConfig) -> DataFrame:
    """Chain the matches, returning each chain's excerpt bounds in both documents and its excerpt-relative ``runs``.

    The ``matches`` (at most ``max_rows``) are partitioned by document, which has at most one match per word.
    """

    def chain_bucket(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_record_batch(list(_iter_chain_rows(bucket, rule)), _CHAINS_SCHEMA)]
        )

    # Each match may become a chain, which needs far more memory than a k-mer.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(_bucket_count(matches, 8 * max_rows)))
    by_bucket = matches.select(*_MATCHES_SCHEMA.names, bucket.alias("bucket")).groupBy(
        "bucket"
    )
    chains = by_bucket.applyInArrow(chain_bucket, from_arrow_schema(_CHAINS_SCHEMA))
    return chains.withColumn("chain_id", F.monotonically_increasing_id())


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each document's ``requests`` into rows, each with the requested word range of its ``text``."""
    for chunk in split_batches(batches, size=_SMALL_CHUNK_BYTES):
        data, starts, _, lengths = find_token_spans(chunk["text"])
        rows = np.repeat(
            np.arange(len(chunk)), chunk["requests"].value_lengths().to_numpy()
        )
        requests = pa.RecordBatch.from_struct_array(chunk["requests"].flatten())
        requests = requests.add_column(0, "doc_id", chunk["doc_id"].take(rows))
        doc_offsets, word_counts = (np.cumsum(lengths) - lengths)[rows], lengths[
            rows
        ] - 1
        byte_starts, byte_ends = (
            starts[doc_offsets + np.minimum(requests[side].to_numpy(), word_counts)]
            for side in ("start", "end")
        )
        # Split the output, as the excerpts of a frequently requested text can be many times its size.
        batch_starts = np.flatnonzero(
            is_run_start(np.cumsum(byte_ends - byte_starts) // CHUNK_BYTES)
        )
        for first, last in pairwise([*batch_starts, len(rows)]):
            spans = zip(
                byte_starts[first:last].tolist(), byte_ends[first:last].tolist()
            )
            excerpts = pa.array(
                [str(data[low:high], "utf-8", "replace") for low, high in spans],
                chunk["text"].type,
            )
            yield requests[first:last].append_column("text", excerpts)


def _fetch_excerpts(requests: DataFrame, docs: DataFrame, work: Location) -> DataFrame:
    """Add the ``text`` in ``[start, end)`` to the staged ``requests``, tokenizing each text once per request bundle."""
    request = F.struct(*(name for name in requests.columns if name != "doc_id"))
    counts = stage(requests.groupBy("doc_id").count(), work)
    hot_docs = counts.where(F.col("count") > _EXCERPTS_PER_BUNDLE)
    bundle = F.pmod(F.xxhash64(request), F.ceil(F.col("count") / _EXCERPTS_PER_BUNDLE))
    bundles = lookup(requests, hot_docs, ["doc_id"], "left").groupBy(
        "doc_id", bundle.alias("bundle")
    )
    bundles = bundles.agg(F.collect_list(request).alias("requests"))
    requested_docs = lookup(docs, counts.select("doc_id"), ["doc_id"], "semi")
    with_text = salted_lookup_join(
        bundles,
        requested_docs,
        ["doc_id"],
        "inner",
        HotKeys.from_counts(hot_docs, ["doc_id"], "count"),
    )
    schema = with_text.select("doc_id", F.inline("requests"), "text").schema
    return with_text.select("doc_id", "requests", "text").mapInArrow(
        _extract_excerpts, schema
    )


def _with_excerpts(chains: DataFrame, docs: DataFrame, work: Location) -> DataFrame:
    """Add ``text`` and ``source_text`` to the staged ``chains``."""
    requests = chains.selectExpr(
        "chain_id",
        "stack(2, false, doc_id, start, end, true, source_doc_id, source_start, source_end)"
        " AS (is_source, doc_id, start, end)",
    )
    excerpts = _fetch_excerpts(requests, docs, work)
    excerpt_pairs = excerpts.groupBy("chain_id").agg(
        F.expr("max(text) FILTER (WHERE NOT is_source) AS text"),
        F.expr("max(text) FILTER (WHERE is_source) AS source_text"),
    )
    return chains.join(excerpt_pairs, "chain_id")


def _widen_chain(
    chain: dict, blocks: list[Match], size: int, source_size: int
) -> dict | None:
    """Double the chain's excerpts on each side where they truncated the extension. Return None if neither did."""
    (x, y, _), (last_x, last_y, length) = blocks[0], blocks[-1]
    extents = [
        (chain["start"], chain["end"], size, x, last_x + length),
        (chain["source_start"], chain["source_end"], source_size, y, last_y + length),
    ]
    left_pad = size * any(
        start > 0 and first < EXTENSION_WORDS for start, _, _, first, _ in extents
    )
    right_pad = size * any(
        num_words == end - start and num_words - last < EXTENSION_WORDS
        for start, end, num_words, _, last in extents
    )
    if not left_pad and not right_pad:
        return None
    shift = min(left_pad, chain["start"])
    source_shift = min(left_pad, chain["source_start"])
    return chain | {
        "start": chain["start"] - shift,
        "end": chain["end"] + right_pad,
        "source_start": chain["source_start"] - source_shift,
        "source_end": chain["source_end"] + right_pad,
        "runs": [
            [x + shift, y + source_shift, length] for x, y, length in chain["runs"]
        ],
    }


def _align_chain(
    chain: dict, rule: PassageConfig
) -> tuple[list[Match], list[Passage], dict | None]:
    """Return a chain's matching blocks, passages and :func:`_widen_chain` result. Self-matches are skipped."""
    doc_words = chain["text"].encode().lower().split()
    source_words = chain["source_text"].encode().lower().split()
    if chain["doc_id"] == chain["source_doc_id"] or len(doc_words) < rule.min_words:
        return [], [], None
    blocks = align(doc_words, source_words, chain["runs"], rule.edit_cost)
    passages = [
        segment
        for segment in find_maximal_segments(blocks, rule.edit_cost)
        if segment.end - segment.start >= rule.min_words
    ]
    return (
        blocks,
        passages,
        (
            _widen_chain(chain, blocks, len(doc_words), len(source_words))
            if blocks
            else None
        ),
    )


def _align_chains(chains: DataFrame, rule: PassageConfig) -> DataFrame:
    """Align each chain, returning its ``passages`` and, as ``seeds``, the windows starting in it that the source lacks.

    A window is open unless one of the passages covers it. Both results are provisional if ``wider`` is set.
    """
    width = rule.min_words

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, size=_SMALL_CHUNK_BYTES):
            hashes, rows, positions, words_left = _window_hashes(
                hash_tokens(chunk["text"]), width
            )
            is_new = words_left >= width
            is_open = np.ones(len(rows), bool)
            passages = []
            widened_chains = []
            for offset, chain in zip(
                np.flatnonzero(positions == 0), chunk.to_pylist(), strict=True
            ):
                blocks, chain_passages, widened_chain = _align_chain(chain, rule)
                widened_chains.append(widened_chain)
                is_new[offset : offset + chain["runs"][0][0]] = False
                for x, _, length in blocks:
                    is_new[offset + x : offset + x + max(length - width + 1, 0)] = False
                for passage in chain_passages:
                    is_open[
                        offset + passage.start : offset + passage.end - width + 1
                    ] = False
                passages.append(
                    [
                        passage.moved(chain["start"], chain["source_start"])
                        for passage in chain_passages
                    ]
                )
            is_new &= (
                positions
                <= (chunk["last_seed"].to_numpy() - chunk["start"].to_numpy())[rows]
            )
            new_idx = np.flatnonzero(is_new)
            first_idx, *repeat_cols = _collapse_periodic_seeds(
                rows[new_idx],
                hashes[new_idx],
                positions[new_idx],
                is_open[new_idx],
                width,
            )
            seed_idx = new_idx[first_idx]
            doc_positions = (
                positions[seed_idx] + chunk["start"].to_numpy()[rows[seed_idx]]
            )
            seeds = pa.StructArray.from_arrays(
                [hashes[seed_idx], doc_positions, *repeat_cols],
                fields=pa.schema(_WINDOW_FIELDS),
            )
            seeds_by_chain = pa.ListArray.from_arrays(
                np.searchsorted(rows[seed_idx], np.arange(len(chunk) + 1)), seeds
            )
            columns = [
                chunk["doc_id"],
                chunk["source_doc_id"],
                passages,
                seeds_by_chain,
                widened_chains,
            ]
            yield pa.record_batch(columns, schema=_ALIGNED_SCHEMA)

    return chains.mapInArrow(align_batches, from_arrow_schema(_ALIGNED_SCHEMA))


def _align_with_widening(
    chains: DataFrame, docs: DataFrame, rule: PassageConfig, work: Location
) -> DataFrame:
    """Run :func:`_align_chains`, widening each chain until its score drops or its texts end."""
    chains, finished = stage(chains, work), []
    while not finished or not chains.isEmpty():
        if len(finished) == 1:
            pending_ids = chains.select(
                F.explode(F.array("doc_id", "source_doc_id")).alias("doc_id")
            )
            docs = stage(lookup(docs, pending_ids.distinct(), ["doc_id"], "semi"), work)
        aligned = stage(_align_chains(_with_excerpts(chains, docs, work), rule), work)
        finished.append(aligned.where("wider IS NULL"))
        chains = aligned.where("wider IS NOT NULL").select("wider.*")
    return reduce(DataFrame.union, finished)


def _exact_runs(fields: list[list[int]], width: int) -> list[Match]:
    """Return the exact matching runs of two texts. Repeats longer than the source's are matched to it repeatedly."""
    runs = []
    for x, y, reach, period, common_reach in zip(*fields):
        last_offset = reach - common_reach
        runs += [
            (x + offset, y, common_reach + width)
            for offset in (*range(0, last_offset, common_reach + period), last_offset)
        ]
    return merge_diagonals(sorted(runs, key=lambda run: (run[0] - run[1], run[0])), 0)


def _exact_passages(matches: DataFrame, rule: PassageConfig) -> DataFrame:
    """Build passages from full-window matches, which need no alignment."""

    def merge_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = [
                (doc_id, source_id, x, x + length, y, y + length, 1.0)
                for doc_id, source_id, *fields in _iter_document_pairs(batch)
                if doc_id != source_id
                for x, y, length in _exact_runs(fields, rule.min_words)
            ]
            yield _to_record_batch(passages, _PASSAGES_SCHEMA)

    return matches.mapInArrow(merge_matches, from_arrow_schema(_PASSAGES_SCHEMA))


def _find_uncovered_seeds(
    matches: DataFrame, passages: DataFrame, rule: PassageConfig, work: Location
) -> DataFrame:
    """Return the occurrences of each seed that appears in a later document outside its ``passages``.

    ``is_open`` marks the uncovered occurrences, and ``size`` is the seed's occurrence count.
    A seed that always follows the same open seed is redundant and is skipped.
    """
    spans = stage(
        passages.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        ),
        work,
    )
    repeats = lookup(
        matches.where("doc_id != source_doc_id").select("doc_id", "x", "seed"),
        spans,
        ["doc_id"],
        "left",
    )
    is_covered = (
        f"exists(spans, span -> span.start <= x AND x + {rule.seed_words} <= span.end)"
    )
    uncovered_seeds = stage(
        repeats.where(f"{is_covered} IS NOT TRUE").select("seed").distinct(), work
    )
    unpivot_expr = "stack(2, doc_id, x, source_doc_id, y) AS (doc_id, position)"
    seeds = (
        lookup(matches, uncovered_seeds, ["seed"], "semi")
        .selectExpr("seed", unpivot_expr)
        .distinct()
    )
    doc_window = Window.partitionBy("doc_id").orderBy("position")
    previous_seed = F.when(
        F.lag("position").over(doc_window) == F.col("position") - 1,
        F.lag("seed").over(doc_window),
    )
    covered_end = F.expr(
        "coalesce(array_max(filter(spans, span -> span.start <= position).end), 0)"
    )
    uncovered_words = F.greatest(
        F.least(F.col("position") + rule.seed_words - covered_end, F.lit(2)), F.lit(0)
    )
    annotated = seeds.withColumn("before", previous_seed).join(spans, "doc_id", "left")
    annotated = stage(
        annotated.select(
            "seed", "doc_id", "position", "before", uncovered_words.alias("outside")
        ),
        work,
    )
    groups = annotated.groupBy("seed").agg(
        F.expr("min(doc_id) AS first_doc_id"),
        F.expr("max(doc_id) FILTER (WHERE outside > 0) AS last_doc_id"),
        F.expr(
            "any(before IS NULL OR outside = 1) OR min(before) < max(before) AS leads"
        ),
        F.count("*").alias("size"),
    )
    groups = stage(
        groups.where("leads AND first_doc_id < last_doc_id").select(
            "seed", "last_doc_id", "size"
        ),
        work,
    )
    members = lookup(annotated, groups, ["seed"]).where("doc_id <= last_doc_id")
    return members.selectExpr(
        "seed", "doc_id", "position", "outside > 0 AS is_open", "size"
    )


def _split_excerpt_requests(
    members: DataFrame, keys: str, corpus_words: int, rule: PassageConfig
) -> list[DataFrame]:
    """Build excerpt requests around the staged ``members``, split into passes with no more words than the corpus."""
    margin = rule.min_words + EXTENSION_WORDS
    num_passes = max(
        math.ceil(members.count() * 2 * margin / max(corpus_words, _MIN_PASS_WORDS)), 1
    )
    requests = members.selectExpr(
        "*", f"greatest(position - {margin}, 0) AS start", f"position + {margin} AS end"
    )
    return [
        requests.where(f"pmod(xxhash64({keys}), {num_passes}) = {pass_idx}")
        for pass_idx in range(num_passes)
    ]


def _hash_passage_ends(
    excerpts: pa.RecordBatch, rule: PassageConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each n-gram that could start or end a passage, together with its seed and which side of the seed it is on.

    Returns the hashes, their excerpt indices and their offsets from the seed.
    """
    hashes, rows, positions, words_left = _window_hashes(
        hash_tokens(excerpts["text"]), rule.end_words
    )
    is_complete = words_left >= rule.end_words
    hashes = hashes[is_complete]
    rows = rows[is_complete]
    offsets = (
        positions[is_complete]
        - (excerpts["position"].to_numpy() - excerpts["start"].to_numpy())[rows]
    )
    return (
        hash_sequences(
            [excerpts["seed"].to_numpy()[rows] + np.sign(offsets), hashes]
        ).view(np.int64),
        rows,
        offsets,
    )


def _sample_common_ends(excerpts: DataFrame, rule: PassageConfig) -> pa.Array:
    """Estimate which :func:`_hash_passage_ends` values are frequent enough to fill much of a tile.

    Sampling affects only how work is distributed, never the results.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"end": _hash_passage_ends(chunk, rule)[0]})
            for chunk in split_batches(batches)
        )

    sample = excerpts.sample(min(_SAMPLES_PER_TILE / _TILE_SIDE, 1.0), seed=1)
    counts = (
        sample.mapInArrow(hash_batches, "end long")
        .groupBy("end")
        .count()
        .where(F.col("count") >= _COMMON_END_MIN_SAMPLES)
    )
    return pa.array(
        [
            row.end
            for row in counts.orderBy(F.desc("count")).limit(_MAX_COMMON_ENDS).collect()
        ],
        _LONG,
    )


def _find_shared_ends(excerpts: DataFrame, rule: PassageConfig) -> DataFrame:
    """For each of the staged ``excerpts``, return a row per shared rare end and one row for all its common ends.

    The offsets ``low`` to ``high`` span the row's end and the common ends. Excerpts that share a rare end form a
    ``group``, unless they all also share the next rare end towards the seed. Common ends use the seed as their group.
    """
    common_ends = _sample_common_ends(excerpts, rule)
    # These rows are twice as wide as k-mer rows.
    num_buckets = _bucket_count(
        excerpts, 4 * (rule.min_words + EXTENSION_WORDS) * excerpts.count()
    )

    def partition_ends(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ends, rows, offsets = _hash_passage_ends(chunk, rule)
        is_seed = offsets == 0
        is_common = is_seed | pc.is_in(ends, common_ends).to_numpy(zero_copy_only=False)
        inner_ends = np.where(is_common, 0, ends)[
            np.arange(len(ends)) - np.sign(offsets)
        ]
        row_starts = np.flatnonzero(is_run_start(rows))
        emit_idx = np.flatnonzero(is_seed | ~is_common)
        low, high = (
            ufunc.reduceat(offsets * is_common, row_starts).astype(np.int32)
            for ufunc in (np.minimum, np.maximum)
        )
        ends, rows, offsets, inner_ends = (
            ends[emit_idx],
            rows[emit_idx],
            offsets[emit_idx].astype(np.int32),
            inner_ends[emit_idx],
        )
        seeds, *member_cols = (
            chunk[name].to_numpy(zero_copy_only=False)[rows]
            for name, _ in _MEMBER_FIELDS
        )
        extent = [np.minimum(low[rows], offsets), np.maximum(high[rows], offsets)]
        bucket_ids = np.where(offsets == 0, rows, ends) % num_buckets
        ends = np.where(offsets == 0, seeds, ends)
        return _encode_bucket_blocks(
            bucket_ids, [seeds, *member_cols, *extent, ends, inner_ends], num_buckets
        )

    def filter_shared_ends(bucket: pa.Table) -> pa.Table:
        columns = decode_blocks(bucket["block"].to_pylist(), len(_ENDS_SCHEMA) + 1)
        shared_idx = np.flatnonzero(
            _is_repeated(columns[-2]) | (columns[-2] == columns[0])
        )
        seeds, doc_ids, positions, is_open, low, high, ends, inner_ends = columns[
            :, shared_idx[columns[-2, shared_idx].argsort()]
        ]
        is_first = is_run_start(ends)

        def reduce_per_end(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            return ufunc.reduceat(values, np.flatnonzero(is_first))[
                np.cumsum(is_first) - 1
            ]

        has_open_repeat = reduce_per_end(
            np.logical_or,
            (is_open > 0) & (doc_ids > reduce_per_end(np.minimum, doc_ids)),
        )
        is_redundant = (
            reduce_per_end(np.minimum, inner_ends)
            == reduce_per_end(np.maximum, inner_ends)
        ) & (inner_ends != 0)
        output_cols = [
            seeds,
            doc_ids,
            positions,
            is_open > 0,
            low,
            high,
            pa.array(ends, mask=is_redundant),
        ]
        return pa.table(output_cols, schema=_ENDS_SCHEMA).filter(
            has_open_repeat | (ends == seeds)
        )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(partition_ends, split_batches(batches, size=CHUNK_BYTES // 3))

    by_bucket = excerpts.mapInArrow(
        partition_batches, from_arrow_schema(_BLOCKS_SCHEMA)
    ).groupBy("bucket")
    return by_bucket.applyInArrow(filter_shared_ends, from_arrow_schema(_ENDS_SCHEMA))


def _group_by_shared_ends(excerpts: DataFrame, rule: PassageConfig) -> DataFrame:
    """Return occurrences whose ends from :func:`_find_shared_ends` span a passage, with each group as ``seed``."""
    # A source may be shorter than its copy, but it contains all the matching words.
    min_source_span, min_copy_span = (
        int(rule.min_words * ratio) - rule.end_words
        for ratio in (rule.min_similarity, 1)
    )
    ends = _find_shared_ends(excerpts, rule).where(
        f"NOT (`group` <=> seed) OR high - low >= {min_source_span}"
    )
    occurrences = ends.groupBy(*(name for name, _ in _MEMBER_FIELDS))
    spans = occurrences.agg(
        F.expr("max(high) - min(low) AS apart"), F.collect_set("group").alias("groups")
    )
    return spans.where(f"apart >= {min_source_span}").selectExpr(
        "explode(groups) AS seed",
        "doc_id",
        "position",
        f"is_open AND apart >= {min_copy_span} AS is_open",
    )


def _split_skewed_groups(
    members: DataFrame,
    docs: DataFrame,
    corpus_words: int,
    rule: PassageConfig,
    work: Location,
) -> DataFrame:
    """Split the staged ``members`` of each seed that is too large for one tile into smaller groups.

    No passage is lost, because both of its texts contain its first and last ``end_words``. If either end is rare,
    they share that end's group. Otherwise they are among the few occurrences whose common ends span a full passage.
    """
    skewed_members = members.where(F.col("size") > _TILE_SIDE).drop("size")
    parts = []
    if skewed_members.isEmpty():
        return members
    for requests in _split_excerpt_requests(skewed_members, "seed", corpus_words, rule):
        with temporary_dir(docs.sparkSession, "ends") as ends_dir:
            parts.append(
                stage(
                    _group_by_shared_ends(
                        stage(_fetch_excerpts(requests, docs, ends_dir), ends_dir), rule
                    ),
                    work,
                )
            )
    regrouped = reduce(DataFrame.union, parts)
    has_open_repeat = F.expr(
        "min(doc_id) < max(doc_id) FILTER (WHERE is_open) AS is_asked"
    )
    sizes = (
        regrouped.groupBy("seed")
        .agg(F.count("*").alias("size"), has_open_repeat)
        .where("is_asked")
        .drop("is_asked")
    )
    return members.where(F.col("size") <= _TILE_SIDE).unionByName(
        lookup(regrouped, stage(sizes, work), ["seed"])
    )


def _assign_member_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each seed's members into blocks and replicate each to every ``tile`` (block pair) of its block."""
    replicated = members.withColumn(
        "blocks", F.ceil(F.col("size") / _TILE_SIDE)
    ).selectExpr(
        "*",
        "pmod(xxhash64(doc_id, position), blocks) AS block",
        "explode(sequence(0L, blocks - 1)) AS other",
    )
    tile_expr = "least(block, other) * blocks + greatest(block, other) AS tile"
    return replicated.selectExpr(
        "seed", tile_expr, "block", "other", "doc_id", "position", "is_open"
    )


def _find_candidate_ends(
    tokens: tuple[np.ndarray, np.ndarray], members: list[dict], rule: PassageConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find n-grams that repeat within a tile and could start or end a passage around an open member's seed.

    Returns the code, member index and position of each occurrence, and a mask of members that could have a passage.
    """
    blocks, xs, is_open = np.array(
        [(m["block"], m["position"] - m["start"], m["is_open"]) for m in members]
    ).T
    hashes, rows, positions, words_left = _window_hashes(tokens, rule.end_words)
    hashes += (blocks // 2)[rows]
    shared_idx = np.flatnonzero(_is_repeated(hashes) & (words_left >= rule.end_words))
    codes = factorize(hashes[shared_idx])
    rows = rows[shared_idx]
    positions = positions[shared_idx]
    bounds = np.searchsorted(rows, np.arange(len(members) + 1))
    x = xs[rows]
    first = positions[bounds[rows]]
    last = positions[bounds[rows + 1] - 1]

    def spans_passage(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (start <= x) & (
            end + rule.end_words
            >= np.maximum(start + rule.min_words, x + rule.seed_words)
        )

    is_candidate = (is_open[rows] > 0) & (
        spans_passage(positions, last) | spans_passage(first, positions)
    )
    keep_idx = np.flatnonzero(np.bincount(codes, is_candidate)[codes])
    return (
        codes[keep_idx],
        rows[keep_idx],
        positions[keep_idx],
        np.bincount(rows[is_candidate], minlength=len(members)) > 0,
    )


def _iter_members_sharing_ends(
    tokens: tuple[np.ndarray, np.ndarray], members: list[dict], rule: PassageConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each open member with the earlier members of its tile that share both ends of a passage around its seed.

    Member sets are stored as integer bitsets, so pairs that share only a short line are never enumerated.
    """
    codes, rows, positions, has_candidate_ends = _find_candidate_ends(
        tokens, members, rule
    )
    starts = np.flatnonzero(is_run_start(rows))
    members_by_code = defaultdict(int)
    members_by_block = defaultdict(int)
    first_bit_by_doc = {}
    seen = set()
    for member_idx, (low, high) in zip(
        rows[starts].tolist(), pairwise([*starts.tolist(), len(rows)])
    ):
        member = members[member_idx]
        member_codes, x, bit = (
            codes[low:high].tolist(),
            member["position"] - member["start"],
            1 << member_idx,
        )
        earlier_mask = members_by_block[member["other"]] & (
            first_bit_by_doc.setdefault((member["block"] // 2, member["doc_id"]), bit)
            - 1
        )
        if has_candidate_ends[member_idx] and earlier_mask:
            code_positions = positions[low:high].tolist()
            bitsets = [members_by_code[code] for code in member_codes]
            suffix_unions = [*accumulate(reversed(bitsets), or_, initial=0)][::-1]
            candidates = 0
            for start, start_bitset in zip(
                code_positions[: bisect_right(code_positions, x)], bitsets
            ):
                end = max(start + rule.min_words, x + rule.seed_words)
                candidates |= (
                    start_bitset
                    & suffix_unions[bisect_left(code_positions, end - rule.end_words)]
                )
            if candidates := candidates & earlier_mask:
                packed_bits = np.frombuffer(
                    candidates.to_bytes(member_idx // 8 + 1, "little"), np.uint8
                )
                yield member_idx, np.flatnonzero(
                    np.unpackbits(packed_bits, bitorder="little").view(bool)
                )
        if (dedup_key := (member["block"], x, member["text"])) not in seen:
            seen.add(dedup_key)
            members_by_block[member["block"]] |= bit
            for code in member_codes:
                members_by_code[code] |= bit


def _hash_bigrams(
    tokens: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash slot of every bigram, each text's offset into them, and a per-text mask of occupied slots."""
    (hashes, rows, *_), num_texts = _window_hashes(tokens, 2), len(tokens[1])
    slots = hashes.astype(np.uint16) % _WORD_PAIR_SLOTS
    is_occupied = np.zeros((num_texts, _WORD_PAIR_SLOTS), bool)
    is_occupied[rows, slots] = True
    return slots, np.searchsorted(rows, np.arange(num_texts + 1)), is_occupied


def _filter_candidates(
    texts: pa.Array, members: list[dict], rule: PassageConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Prune the candidates from :func:`_iter_members_sharing_ends` that are missing too many bigrams.

    An edit breaks at most two bigrams, which gives an upper bound on the score of any alignment.
    """
    miss_score = max(1 - rule.edit_cost, (1 - rule.edit_cost) / 2)
    tokens = hash_tokens(texts)
    bigrams = None
    for member_idx, candidates in _iter_members_sharing_ends(tokens, members, rule):
        slots, bounds, is_occupied = bigrams = bigrams or _hash_bigrams(tokens)
        member_slots = slots[bounds[member_idx] : bounds[member_idx + 1] - 2]
        x = members[member_idx]["position"] - members[member_idx]["start"]
        scores = np.zeros((len(candidates), len(member_slots) + 1))
        np.cumsum(
            np.where(is_occupied[candidates[:, None], member_slots], 1, miss_score),
            axis=1,
            out=scores[:, 1:],
        )
        ends = np.arange(
            max(rule.min_words, x + rule.seed_words), len(member_slots) + 2
        )
        prefix_min = np.minimum.accumulate(scores[:, : x + 1], axis=1)[
            :, np.minimum(ends - rule.min_words, x)
        ]
        yield member_idx, candidates[
            (scores[:, ends - 1] + 1 >= prefix_min).any(axis=1)
        ]


def _chunk_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup excerpts sorted by tile into roughly chunk-sized tables without splitting any tile."""
    buffered: list[pa.RecordBatch] = []
    for chunk in split_batches(batches, size=_SMALL_CHUNK_BYTES):
        last_tile_start = np.flatnonzero(
            is_run_start(chunk["seed"].to_numpy(), chunk["tile"].to_numpy())
        )[-1]
        if last_tile_start or (
            buffered
            and any(buffered[-1][key][-1] != chunk[key][0] for key in ("seed", "tile"))
        ):
            yield pa.Table.from_batches([*buffered, chunk[:last_tile_start]])
            buffered = []
        buffered.append(chunk[last_tile_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _search_tiles(tiles: pa.Table, rule: PassageConfig) -> Iterator[tuple]:
    """Match each open seed occurrence to the first earlier one in its tile that yields a passage around it.

    Most tiles are tiny, so they are searched in batches. Tile ``n`` has blocks ``2 * n`` and ``2 * n + 1``.
    """
    tiles = tiles.sort_by(
        [(name, "ascending") for name in ("seed", "tile", "doc_id", "position")]
    )
    seed, tile, block, other = (
        tiles[name].to_numpy() for name in ("seed", "tile", "block", "other")
    )
    base_block = 2 * np.cumsum(is_run_start(seed, tile))
    fields = {
        name: tiles[name].to_numpy()
        for name in ("doc_id", "position", "start", "is_open", "text")
    }
    fields |= {
        "block": base_block + (block > other),
        "other": base_block + (other > block),
    }
    members = [
        dict(zip(fields, values))
        for values in zip(*(column.tolist() for column in fields.values()))
    ]
    for member_idx, candidates in _filter_candidates(
        tiles["text"].combine_chunks(), members, rule
    ):
        member = members[member_idx]
        member_words, x = (
            member["text"].encode().lower().split(),
            member["position"] - member["start"],
        )
        for source in map(members.__getitem__, candidates):
            other = source["text"].encode().lower().split()
            y = source["position"] - source["start"]
            segments = find_maximal_segments(
                align(member_words, other, [(x, y, 0)], rule.edit_cost), rule.edit_cost
            )
            seed_segment = next(
                (segment for segment in segments if segment.start <= x < segment.end),
                None,
            )
            if seed_segment and seed_segment.end - seed_segment.start >= rule.min_words:
                passage = seed_segment.moved(member["start"], source["start"])
                yield member["doc_id"], source["doc_id"], member["position"], source[
                    "position"
                ], *passage
                break


def _partners(
    members: DataFrame,
    docs: DataFrame,
    corpus_words: int,
    rule: PassageConfig,
    work: Location,
) -> DataFrame:
    """Return the earliest :func:`_search_tiles` match for each open occurrence in the staged ``members``.

    Tiles are searched in passes, so that the excerpts never use much more disk space than the corpus.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(list(_search_tiles(tiles, rule)), _PARTNERS_SCHEMA)
            for tiles in _chunk_by_tile(batches)
        )

    pass_results = []
    for requests in _split_excerpt_requests(members, "seed, tile", corpus_words, rule):
        excerpts = (
            _fetch_excerpts(requests, docs, work)
            .repartition("seed", "tile")
            .sortWithinPartitions("seed", "tile")
        )
        pass_results.append(
            stage(
                excerpts.mapInArrow(
                    search_batches, from_arrow_schema(_PARTNERS_SCHEMA)
                ),
                work,
            )
        )
    earliest = F.min(F.struct("source_doc_id", "y", *Passage._fields)).alias("earliest")
    return (
        reduce(DataFrame.union, pass_results)
        .groupBy("doc_id", "x")
        .agg(earliest)
        .select("doc_id", "x", "earliest.*")
    )


def _partner_passages(
    partners: DataFrame, docs: DataFrame, rule: PassageConfig, work: Location
) -> DataFrame:
    """Return the single-seed passages of the staged ``partners``, plus those found by chaining their seeds."""
    seed_passages = partners.select(_PASSAGES_SCHEMA.names)
    if partners.isEmpty():
        return seed_passages
    chains = _build_chains(
        partners.withColumn("reach", F.lit(0)), partners.count(), rule
    )
    aligned = _align_with_widening(chains, docs, rule, work)
    return seed_passages.unionByName(
        aligned.select("doc_id", "source_doc_id", F.inline("passages"))
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages that are contained in another passage of the same document."""
    order = (
        "start",
        F.desc("end"),
        F.desc("similarity"),
        "source_doc_id",
        "source_start",
        "source_end",
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = passages.withColumn("reached", F.max("end").over(preceding_window))
    return with_max_end.where("end > coalesce(reached, 0)").drop("reached")


def find_repeated_passages(
    docs: DataFrame, rule: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row per passage that a document shares with a document with a smaller id.

    Each row has ``doc_id``, the passage's word range from ``start`` to ``end`` (exclusive), the same for the
    earlier copy (``source_doc_id``, ``source_start``, ``source_end``), and their ``similarity``.

    Every exact copy of ``min_words`` words is covered by a passage; text that repeats more often than its
    source is covered by several. An edited copy is found if it shares a seed (``seed_words`` consecutive matching
    words) with its source. A seed that recurs within ``min_words`` counts only at its first position.
    Passages may overlap, but none is contained in another.

    Empty, null and short texts have no passages. Null and duplicate ids, extra columns and empty tables
    are handled as described in :mod:`featureloom.llm`.
    """
    docs, spark = prepare_documents(docs), docs.sparkSession
    corpus_words = (
        docs.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    ) // _BYTES_PER_WORD
    with temporary_dir(spark, "passages") as work:
        with temporary_dir(spark, "seeds") as seeds_dir:
            seeds = stage(_find_seeds(docs, corpus_words, rule), seeds_dir)
            matches = _resolve_seed_matches(seeds, seeds_dir)
            aligned = _align_with_widening(
                _build_chains(matches, seeds.count(), rule), docs, rule, seeds_dir
            )
            chained_passages = aligned.select(
                "doc_id", "source_doc_id", F.inline("passages")
            )
            exact_passages = _exact_passages(
                _window_matches(aligned.select("doc_id", F.inline("seeds")), seeds_dir),
                rule,
            )
            passages = stage(
                _drop_nested_passages(chained_passages.unionByName(exact_passages)),
                work,
            )
            members = stage(
                _find_uncovered_seeds(matches, passages, rule, seeds_dir), work
            )
        tiles = stage(
            _assign_member_tiles(
                _split_skewed_groups(members, docs, corpus_words, rule, work)
            ),
            work,
        )
        partners = stage(_partners(tiles, docs, corpus_words, rule, work), work)
        return stage(
            _drop_nested_passages(
                passages.unionByName(_partner_passages(partners, docs, rule, work))
            )
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the words covered by ``passages`` from ``text``, preserving all other columns.

    Each word is removed along with its leading whitespace. Texts without passages, including nulls, are unchanged.
    """
    spans = passages.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    tokens = F.when(
        F.isnotnull("spans"), words(F.col("doc.text"), rf"\s*+{WORD_PATTERN}|\s++")
    )
    tokenized = (
        pack_documents(docs)
        .join(spans, "doc_id", "left")
        .withColumn("pieces", evaluate_once(tokens))
    )
    removed_positions = (
        "flatten(transform(spans, span -> sequence(span.start, span.end - 1)))"
    )
    remaining_tokens = F.expr(
        f"transform(array_except(sequence(0L, size(pieces) - 1), {removed_positions}), at -> get(pieces, at))"
    )
    text = F.when(F.isnull("spans"), F.col("doc.text")).otherwise(
        F.array_join(remaining_tokens, "")
    )
    return unpack_documents(tokenized, {"text": text})
