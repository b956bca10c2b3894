"""Count the words and n-grams of a corpus into sorted hash arrays, with one shuffle per order.

Records are partitioned into shards by the hash of the whole n-gram and pre-aggregated before every shuffle,
so neither frequent n-grams nor frequent contexts cause skew. They are shuffled as compressed blocks of word
ids. Counting runs from the highest order down: each shard writes its n-gram counts, then emits the
continuation count of each suffix and the successor statistics of each context for the next lower order.

A record matrix has one column per record, with the key rows first and the count rows after them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.llm.blocks import decode_blocks, encode_blocks
from featureloom.llm.hash_arrays import MappedTable, Shard
from featureloom.llm.word_arrays import (
    split_batches,
    dictionary_encode_tokens,
    is_run_start,
    hash_sequences,
    sliding_window_views,
    stable_argsort,
)

UNKNOWN, START, _FIRST_WORD = 0, 1, 2

# A word has an id and a count. An n-gram has a count and, below the highest order, four context statistics:
# the total count of its successors, and how many of them were seen once, twice and three or more times.
WORD_WIDTH, CONTEXT_WIDTH = 2, 4

# Table statistics (the "tally" column): total count, number of entries, and entries with a count of 1, 2, 3 and 4.
_STATS_WIDTH = 6
_BLOCKS_SCHEMA = "shard long, block binary, tally array<long>"


def _sum_by_key(
    records: Sequence[np.ndarray], num_key_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts by key, returning the distinct keys' hashes and one aggregated record per key."""
    hashes = hash_sequences(records[:num_key_rows])
    order = stable_argsort(hashes)
    dup_pos = np.flatnonzero(~is_run_start(hashes.take(order)))
    dup_idx = order[dup_pos]
    first_idx = order[
        np.maximum.accumulate((dup_pos - 1) * (np.diff(dup_pos, prepend=-1) > 1))
    ]
    # Most keys occur once, so keep the input order and only merge duplicates into their first occurrence.
    is_first = np.ones(len(hashes), bool)
    is_first[dup_idx] = False
    unique_idx = np.flatnonzero(is_first)
    target_idx = np.cumsum(is_first)[first_idx] - 1
    merged = np.zeros((len(records), len(unique_idx)), np.int64)
    for row, values in enumerate(records):
        if values.any():
            merged[row] = values[unique_idx]
            if row >= num_key_rows:
                np.add.at(
                    merged[row],
                    target_idx,
                    values[dup_idx].astype(np.int64, copy=False),
                )
    return hashes[unique_idx], merged


def _rows(
    shard_ids: list[int | None],
    blocks: list[bytes | None],
    stats: list[int] | None = None,
) -> pa.RecordBatch:
    stats_array = pa.array([stats] * len(shard_ids), pa.list_(pa.int64()))
    return pa.record_batch(
        {
            "shard": pa.array(shard_ids, pa.int64()),
            "block": pa.array(blocks, pa.binary()),
            "tally": stats_array,
        }
    )


def _partition_by_shard(
    records: Sequence[np.ndarray], num_key_rows: int, num_shards: int
) -> pa.RecordBatch:
    """Sum ``records`` by key and hash-partition them into one block per non-empty shard."""
    hashes, records = _sum_by_key(records, num_key_rows)
    shard_ids = hashes % np.uint64(num_shards)
    order = stable_argsort(shard_ids << np.uint64(32) | records[0].astype(np.uint32))
    sizes = np.bincount(shard_ids.view(np.int64))
    nonempty_shards = np.flatnonzero(sizes)
    return _rows(
        nonempty_shards.tolist(),
        encode_blocks(records, order, (np.cumsum(sizes) - sizes)[nonempty_shards]),
    )


def _build_stats_batch(counts: np.ndarray) -> pa.RecordBatch:
    stats = [
        counts.sum(),
        len(counts),
        *(np.count_nonzero(counts == count) for count in (1, 2, 3, 4)),
    ]
    return _rows([None], [None], [int(value) for value in stats])


def _for_each_shard(
    blocks: DataFrame,
    shard_ids: range,
    num_rows: int,
    reducer: Callable[[int, np.ndarray], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Call ``reducer`` with the id and records of each shard in ``shard_ids``, including empty shards."""

    def decode_and_reduce(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_blocks = [
            block
            for batch in batches
            for block in batch["block"].drop_null().to_pylist()
        ]
        yield from reducer(key[0].as_py(), decode_blocks(shard_blocks, num_rows))

    placeholders = blocks.sparkSession.range(
        shard_ids.start, shard_ids.stop, shard_ids.step, 1
    ).toDF("shard")
    selected_blocks = blocks.filter(F.col("shard") % shard_ids.step == shard_ids.start)
    combined = selected_blocks.drop("tally").unionByName(
        placeholders, allowMissingColumns=True
    )
    return combined.groupBy("shard").applyInArrow(decode_and_reduce, _BLOCKS_SCHEMA)


def sum_shard_stats(shard_results: DataFrame) -> list[int]:
    """Sum the per-shard statistics in a result of :func:`count_words` or :func:`count_ngrams_of_order`."""
    sums = (F.sum(F.col("tally")[i]) for i in range(_STATS_WIDTH))
    return list(shard_results.agg(*sums).collect()[0])


def count_words(docs: DataFrame, num_shards: int, folder_uri: str) -> DataFrame:
    """Return a lazy job that writes the vocabulary of ``docs`` to ``folder_uri``. Frequent words get small ids."""

    def count_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            hashes, indices, _ = dictionary_encode_tokens(chunk["text"])
            yield _partition_by_shard(
                np.stack([hashes.view(np.int64), np.bincount(indices)]), 1, num_shards
            )

    def reduce_shard(shard_id: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes, (_, counts) = _sum_by_key(records, 1)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        ids = _FIRST_WORD + ranks * num_shards + shard_id
        Shard.build(hashes, np.stack([ids, counts]), whole_keys=True).write(
            folder_uri, shard_id
        )
        yield _build_stats_batch(counts)

    return _for_each_shard(
        docs.select("text").mapInArrow(count_and_partition, _BLOCKS_SCHEMA),
        range(num_shards),
        2,
        reduce_shard,
    )


def encode(
    texts: pa.Array, vocabulary: MappedTable, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts as a single token stream, left-padding each text with ``order - 1`` ``START`` tokens.

    Returns the ids and training counts of the distinct tokens, the stream as indices into those arrays, and
    each text's token count excluding ``START``.
    """
    hashes, indices, lengths = dictionary_encode_tokens(texts)
    ids, counts = np.vstack(
        [vocabulary.get(hash_sequences([hashes])), [START, 0]]
    ).T.copy()
    stream = np.insert(
        indices, np.repeat(np.cumsum(lengths) - lengths, order - 1), len(hashes)
    )
    return ids, counts, stream.astype(np.int64), lengths


def partition_ngrams(
    docs: DataFrame, order: int, num_shards: int, load_vocab: Callable[[], MappedTable]
) -> DataFrame:
    """Return sharded blocks of n-gram counts for the highest ``order``, with one n-gram per token of ``docs``."""

    def count_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocab()
        for chunk in split_batches(batches):
            ids, _, stream, _ = encode(chunk["text"], vocabulary, order)
            columns = sliding_window_views(ids[stream], order)
            is_token = columns[-1] != START
            yield _partition_by_shard(
                [column[is_token] for column in (*columns, is_token)], order, num_shards
            )

    return docs.select("text").mapInArrow(count_and_partition, _BLOCKS_SCHEMA)


def count_ngrams_of_order(
    blocks: DataFrame, order: int, width: int, shard_ids: range, folder_uri: str
) -> DataFrame:
    """Return a lazy job that writes n-grams of one ``order`` to ``folder_uri`` and emits blocks for ``order - 1``.

    Only the shards in ``shard_ids`` are processed. The range's ``stop`` must be the total number of shards.
    """
    num_shards = shard_ids.stop

    def reduce_shard(shard_id: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        hashes, records = _sum_by_key(records, order)
        Shard.build(hashes, records[order:]).write(folder_uri, shard_id)
        has_count = records[order] > 0
        *ids, counts = (values[has_count] for values in records[: order + 1])
        del hashes, records
        # An n-gram padded beyond the start of a text is only a placeholder for its suffix.
        is_padded = ids[1] == START if order > 1 else np.zeros(len(counts), bool)
        yield _build_stats_batch(counts[~is_padded])
        if order > 1:
            zeros = np.zeros(len(counts), bool)
            suffix_records = [
                *ids[1:],
                np.where(is_padded, counts, 1),
                *[zeros] * CONTEXT_WIDTH,
            ]
            yield _partition_by_shard(suffix_records, order - 1, num_shards)
            context_records = [
                *ids[:-1],
                zeros,
                counts,
                counts == 1,
                counts == 2,
                counts > 2,
            ]
            yield _partition_by_shard(
                [values[~is_padded] for values in context_records],
                order - 1,
                num_shards,
            )

    return _for_each_shard(blocks, shard_ids, order + width, reduce_shard)
