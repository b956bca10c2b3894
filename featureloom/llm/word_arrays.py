"""Batches of texts as flat arrays of word hashes, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task handles this much text at a time, about a million words.
CHUNK_BYTES = 6 << 20

# The arrays for this much text stay in the processor's cache.
_CACHE_BLOCK_BYTES = 1 << 18


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of ``column``. A text is never cut."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        _, starts = np.unique((np.cumsum(sizes) - sizes) // size, return_index=True)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def dictionary_encode_tokens(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into words, A to Z in lower case, and end each text with one empty token.

    Returns the hashes of the distinct tokens, each token's place among those, and each text's number of tokens.
    """
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    ended = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
    )
    tokens = pc.ascii_split_whitespace(ended)
    encoded = tokens.flatten().dictionary_encode()
    spellings = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )
    return (
        hashes,
        encoded.indices.to_numpy(),
        pc.list_value_length(tokens).to_numpy().astype(np.int64),
    )


def find_token_spans(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the words of texts without copying each, and end each text with one empty token.

    Returns the bytes of all texts, each token's start and size in these, and each text's number of tokens.
    """
    # The dot holds the place of the empty token, and the spaces let eight bytes be read from any token.
    ending = pa.scalar(".".ljust(8), pa.large_string())
    space = pa.scalar(" ", pa.large_string())
    _, offsets, values = pc.binary_join_element_wise(
        texts.cast(pa.large_string()), ending, space
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    data = np.frombuffer(values, np.uint8, offsets[-1])
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[::2].copy()
    sizes = edges[1::2] - edges[::2]
    bounds = np.searchsorted(starts, offsets)
    sizes[bounds[1:] - 1] = 0
    return data, starts, sizes, np.diff(bounds)


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash for each span of ``data``: the sum over its pieces of eight bytes, each hashed with the bytes left."""
    pieces = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hashed(places: np.ndarray, left: np.ndarray) -> np.ndarray:
        return hash_sequences(
            [pieces[places] << (8 * np.maximum(8 - left, 0)).view(np.uint64), left]
        )

    hashes = hashed(starts, sizes)
    longer = np.flatnonzero(sizes > 8)
    further = (sizes[longer] - 1) // 8
    owners = np.repeat(longer, further)
    skips = 8 * (
        np.arange(1, len(owners) + 1) - np.repeat(np.cumsum(further) - further, further)
    )
    np.add.at(hashes, owners, hashed(starts[owners] + skips, sizes[owners] - skips))
    return hashes


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every token of :func:`token_spans`, A to Z in lower case, and each text's number of tokens.

    It is quicker than :func:`hashed_tokens` where the distinct tokens are not needed, and gives other hashes.
    """
    hashes = [np.empty(0, np.uint64)]
    lengths = [np.empty(0, np.int64)]
    for part in split_batches(
        [pa.record_batch({"text": texts})], size=_CACHE_BLOCK_BYTES
    ):
        *spans, counts = find_token_spans(pc.ascii_lower(part["text"]))
        hashes.append(_hash_spans(*spans))
        lengths.append(counts)
    return np.concatenate(hashes), np.concatenate(lengths)


def hash_sequences(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One 64-bit hash for each position across equally long ``columns`` of 64-bit integers, in their order."""
    hashes = np.uint64(0x9E3779B97F4A7C15)
    for column in columns:
        # The shifts and multipliers of the SplitMix64 finaliser.
        hashes = hashes + column.view(np.uint64)
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes ^= hashes >> np.uint64(shift)
            hashes *= np.uint64(multiplier)
        hashes ^= hashes >> np.uint64(31)
    return hashes


def sliding_window_views(values: np.ndarray, width: int) -> list[np.ndarray]:
    """All windows of ``width`` consecutive values, as one view per place in the window."""
    count = max(len(values) - width + 1, 0)
    return [values[skip : skip + count] for skip in range(width)]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """What a stable ``argsort`` gives for unsigned 64-bit ``keys``, but several times as fast."""
    # NumPy sorts values far faster than places, so each place travels in the low bits of its key.
    place_bits = len(keys).bit_length()
    dropped = max(int(keys.max(initial=0)).bit_length() + place_bits - 64, 0)
    tagged = keys >> np.uint64(dropped)
    tagged <<= np.uint64(place_bits)
    tagged |= np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    order = tagged.view(np.int64) & ((1 << place_bits) - 1)
    if dropped:
        is_first = is_run_start(tagged >> np.uint64(place_bits))
        tied = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        order[tied] = order[tied][np.argsort(keys[order[tied]], kind="stable")]
    return order


def factorize(values: np.ndarray) -> np.ndarray:
    """The number of each value among the distinct ones, in the order of their first occurrences."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Whether each of the :func:`value_codes` has not occurred before."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each position is the first, or differs from the one before it in any of the ``columns``."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts
