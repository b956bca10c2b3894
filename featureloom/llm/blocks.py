"""Encode integer columns as compressed blocks, so that a shuffle moves a few rows instead of one per record.

Each column is split into byte planes (byte-stream split), which compress well. All-zero planes are omitted.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

_COUNT_BYTES = 4


def encode_blocks(
    columns: Sequence[np.ndarray], row_indices: np.ndarray, block_starts: np.ndarray
) -> list[bytes]:
    """Encode the rows of ``columns`` selected by ``row_indices``, starting a block at each of ``block_starts``."""
    plane_mask = (
        np.array([np.bitwise_or.reduce(column) for column in columns], np.int64).view(
            np.uint8
        )
        > 0
    )
    planes = np.empty((np.count_nonzero(plane_mask), len(row_indices)), np.uint8)
    plane_index = 0
    for column, column_mask in zip(columns, plane_mask.reshape(-1, 8)):
        column_bytes = (
            column.take(row_indices).astype(np.int64, copy=False).view(np.uint8)
            if column_mask.any()
            else None
        )
        for byte_index in np.flatnonzero(column_mask):
            planes[plane_index], plane_index = (
                column_bytes[byte_index::8],
                plane_index + 1,
            )
    plane_bitmap = np.packbits(plane_mask).tobytes()
    return [
        (end - start).to_bytes(_COUNT_BYTES)
        + plane_bitmap
        + pa.compress(planes[:, start:end].ravel(), "zstd", asbytes=True)
        for start, end in pairwise([*block_starts.tolist(), len(row_indices)])
    ]


def decode_blocks(blocks: Sequence[bytes], num_columns: int) -> np.ndarray:
    """Decode and concatenate ``blocks`` into an int64 matrix of shape ``(num_columns, total records)``."""
    offsets = [0, *accumulate(int.from_bytes(block[:_COUNT_BYTES]) for block in blocks)]
    planes = np.zeros((8 * num_columns, offsets[-1]), np.uint8)
    plane_mask = np.zeros(8 * num_columns, bool)
    for block, (start, end) in zip(blocks, pairwise(offsets)):
        plane_indices = np.flatnonzero(
            np.unpackbits(np.frombuffer(block, np.uint8, num_columns, _COUNT_BYTES))
        )
        data = pa.decompress(
            block[_COUNT_BYTES + num_columns :],
            len(plane_indices) * (end - start),
            "zstd",
            asbytes=True,
        )
        planes[plane_indices, start:end], plane_mask[plane_indices] = (
            np.frombuffer(data, np.uint8).reshape(len(plane_indices), end - start),
            True,
        )
    columns = np.zeros((num_columns, offsets[-1]), np.int64)
    for plane_index in np.flatnonzero(plane_mask):
        columns[plane_index // 8].view(np.uint8)[plane_index % 8 :: 8] = planes[
            plane_index
        ]
    return columns
