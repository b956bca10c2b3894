"""Read-only lookup tables from 64-bit hashes to counts, stored as memory-mapped sorted arrays.

A table is a directory of shards, partitioned by ``hash % shards``. Hashes are sorted within each shard.
A small bucket index implies their high bits, so only the low 32 bits are stored, and values are
dictionary-encoded against the shard's distinct rows of counts. An entry takes five or six bytes, and the
false positive rate is below one in a hundred million lookups.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, fields
from itertools import pairwise

import numpy as np
import pyarrow as pa

from featureloom.llm.task_files import resolve_filesystem
from featureloom.llm.word_arrays import (
    is_first_occurrence,
    is_run_start,
    hash_sequences,
    stable_argsort,
    factorize,
)

_BUCKET_ENTRIES = 32
_MAX_OPEN_SHARDS = 4096


def _bucket_indices(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


@dataclass(frozen=True)
class Shard:
    """One shard of a table, stored as a sorted hash array.

    Attributes:
        directory: Start offset of each bucket, followed by the end offset of the last one. Hashes are
            bucketed by their high bits.
        keys: The stored bits of each hash, ascending within a bucket.
        codes: The row index into ``values`` for each hash.
        values: The distinct rows of counts, flattened in row-major order.
    """

    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, counts: np.ndarray, *, whole_keys: bool = False
    ) -> Shard:
        """Build a shard from distinct ``hashes``, each with a column of ``counts``. ``whole_keys`` stores all 64 bits."""
        n_buckets = len(hashes) // _BUCKET_ENTRIES + 1
        buckets = _bucket_indices(hashes, n_buckets)
        keys = hashes.astype(np.uint64 if whole_keys else np.uint32)
        sort_order = stable_argsort(
            keys if whole_keys else (buckets << 32 | keys).view(np.uint64)
        )
        codes = factorize(hash_sequences(counts))
        first_indices = np.flatnonzero(is_first_occurrence(codes))
        bucket_offsets = np.cumsum(
            np.bincount(buckets + 1, minlength=n_buckets + 1)
        ).astype(np.uint32)
        downcast_codes = codes.astype(np.min_scalar_type(len(first_indices)))[
            sort_order
        ]
        return cls(
            bucket_offsets,
            keys[sort_order],
            downcast_codes,
            counts[:, first_indices].T.ravel(),
        )

    def write(self, folder_uri: str, shard_id: int) -> None:
        """Write the shard to a temporary file and rename it into place, so task retries are idempotent."""
        filesystem, folder = resolve_filesystem(folder_uri)
        arrays = {
            shard_field.name: getattr(self, shard_field.name)
            for shard_field in fields(self)
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(data)], data)
                for name, data in arrays.items()
            }
        )
        temp_path = f"{folder}/_{shard_id}-{uuid.uuid4().hex}"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, f"{folder}/{shard_id}.arrow")

    @classmethod
    def map(cls, folder: str, shard_id: int) -> Shard:
        """Memory-map a stored shard, so all workers on a host share its arrays through the page cache."""
        batch = pa.ipc.open_file(pa.memory_map(f"{folder}/{shard_id}.arrow")).get_batch(
            0
        )
        return cls(*(column.values.to_numpy() for column in batch.columns))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Binary search each hash's bucket, returning the indices into ``hashes`` of the matches and their codes."""
        if not len(self.keys):
            return np.empty(0, np.int64), self.codes
        query_keys = hashes.astype(self.keys.dtype)
        buckets = _bucket_indices(hashes, len(self.directory) - 1)
        position = self.directory.take(buckets).astype(np.int64)
        last = self.directory[1:].take(buckets) - np.int64(1)
        is_nonempty = position <= last
        for bit in reversed(range(int((last - position).max()).bit_length())):
            # Multiply instead of branching to avoid branch mispredictions.
            position += (
                self.keys.take(np.minimum(position + (1 << bit), last)) <= query_keys
            ) * (1 << bit)
        np.minimum(position, last, out=position)
        match_indices = np.flatnonzero(
            is_nonempty & (self.keys.take(position) == query_keys)
        )
        return match_indices, self.codes.take(position[match_indices])


@dataclass
class MappedTable:
    """A memory-mapped table of ``shards`` shards in a locally readable ``folder``, with ``width`` counts per hash."""

    folder: str
    shards: int
    width: int
    _open: dict[int, Shard] = field(default_factory=dict)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return one row of counts per hash, with zeros for missing hashes."""
        rows, codes = self.coded(hashes)
        return rows.take(codes, axis=0)

    def coded(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return dictionary-encoded counts: the rows of counts and each hash's row index.

        Most hashes share a row with others. Each shard is accessed at most once.
        """
        shard_ids = (hashes % np.uint64(self.shards)).astype(
            np.min_scalar_type(self.shards)
        )
        sort_order = np.argsort(shard_ids, kind="stable")
        row_chunks = [np.zeros((1, self.width), np.int64)]
        n_rows = 1
        codes = np.zeros(len(hashes), np.int64)
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(shard_ids[sort_order])), len(sort_order)]
        ):
            query_indices = sort_order[start:end]
            shard = self._shard(int(shard_ids[query_indices[0]]))
            rows, (match_indices, shard_codes) = shard.values.reshape(
                -1, self.width
            ), shard.find(hashes.take(query_indices))
            if len(rows) > len(shard_codes):
                rows = rows.take(shard_codes, axis=0)
                shard_codes = np.arange(len(shard_codes))
            codes[query_indices[match_indices]] = shard_codes + np.int64(n_rows)
            row_chunks.append(rows)
            n_rows += len(rows)
        return np.concatenate(row_chunks), codes

    def _shard(self, shard_id: int) -> Shard:
        shard = self._open.get(shard_id) or Shard.map(self.folder, shard_id)
        if len(self._open) < _MAX_OPEN_SHARDS:
            self._open[shard_id] = shard
        return shard
