"""Chaining the seed matches of two texts and aligning the chains, for use inside tasks.

A match ``(x, y, length)`` pairs the words from ``x`` in one text with as many from ``y`` in the other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import compress, count, groupby, repeat
from operator import add, eq, ne
from typing import NamedTuple

Match = tuple[int, int, int]

EXTENSION_WORDS = 64


class Passage(NamedTuple):
    """Two aligned stretches, each up to but not including its end, and the share of matching words."""

    start: int
    end: int
    source_start: int
    source_end: int
    similarity: float

    def moved(self, x: int, y: int) -> Passage:
        """The same passage, ``x`` words later in its text and ``y`` words later in its source."""
        return Passage(
            self.start + x,
            self.end + x,
            self.source_start + y,
            self.source_end + y,
            self.similarity,
        )


class _PrefixMaxTree:
    """A Fenwick tree: the greatest item stored before a place, in logarithmic time."""

    def __init__(self, places: int) -> None:
        self._nodes: list[tuple[float, int]] = [(float("-inf"), -1)] * (places + 1)

    def store(self, place: int, item: tuple[float, int]) -> None:
        place += 1
        while place < len(self._nodes):
            self._nodes[place] = max(self._nodes[place], item)
            place += place & -place

    def before(self, place: int) -> tuple[float, int]:
        best = self._nodes[0]
        while place:
            best = max(best, self._nodes[place])
            place &= place - 1
        return best


def merge_diagonals(matches: Iterable[Match], max_gap: int) -> list[Match]:
    """Merge each of the ordered ``matches`` into the one before, if it continues that within ``max_gap`` words."""
    runs: list[Match] = []
    for x, y, length in matches:
        if (
            runs
            and x - y == runs[-1][0] - runs[-1][1]
            and x <= runs[-1][0] + runs[-1][2] + max_gap
        ):
            first_x, first_y, so_far = runs.pop()
            x, y, length = first_x, first_y, max(so_far, x + length - first_x)
        runs.append((x, y, length))
    return runs


def find_collinear_chains(
    runs: Sequence[Match], reward: float, gap_cost: float, max_gap: int
) -> list[list[Match]]:
    """Partition ``runs``, which are ordered and disjoint in x, into chains that rise in both texts.

    A chain earns each run's length plus ``reward``, and pays ``gap_cost`` for every word between runs in
    either text. That cost splits into a term per run, so the best predecessor is a prefix maximum over y.
    Chains are taken best first, and are cut where a gap exceeds ``max_gap``.
    """
    ends = sorted({y + length for _, y, length in runs})
    tree = _PrefixMaxTree(len(ends))
    scores = []
    previous = []
    for number, (x, y, length) in enumerate(runs):
        credit, best = tree.before(bisect_left(ends, y))
        inherited = credit - gap_cost * (x + y)
        scores.append(length + reward + max(inherited, 0))
        previous.append(best if inherited > 0 else None)
        tree.store(
            bisect_left(ends, y + length),
            (scores[-1] + gap_cost * (x + y + 2 * length), number),
        )

    chains, unused = [], set(range(len(runs)))
    for number in sorted(unused, key=scores.__getitem__, reverse=True):
        chain: list[Match] = []
        while number in unused and (
            not chain or _gap_edit_count(runs[number], chain[-1]) <= max_gap
        ):
            unused.remove(number)
            chain.append(runs[number])
            number = previous[number]
        if chain:
            chains.append(chain[::-1])
    return chains


def _gap_edit_count(earlier: Match, later: Match) -> int:
    """The fewest edits that lead from the end of one match to the start of the next."""
    return max(later[0] - earlier[0], later[1] - earlier[1]) - earlier[2]


def _common_prefix_length(one: Sequence[bytes], other: Sequence[bytes]) -> int:
    """With how many equal words two texts begin."""
    return next(compress(count(), map(ne, one, other)), min(len(one), len(other)))


def _has_common_run(one: Sequence[bytes], other: Sequence[bytes], length: int) -> bool:
    """Whether two texts have ``length`` consecutive words in common."""
    runs, other_runs = (
        zip(*[text[skip:] for skip in range(length)]) for text in (one, other)
    )
    return not set(runs).isdisjoint(other_runs)


def _lcs_runs(one: Sequence[bytes], other: Sequence[bytes]) -> Iterator[Match]:
    """A longest common subsequence, run by run, by the bit-parallel method of Crochemore et al. (2001)."""
    x = y = _common_prefix_length(one, other)
    if x:
        yield 0, 0, x
    size, other_size = len(one), len(other)
    masks: dict[bytes, int] = {}
    for bit, word in enumerate(reversed(other[y:])):
        masks[word] = masks.get(word, 0) | 1 << bit
    rows = [(1 << (other_size - y)) - 1]
    for word in reversed(one[x:]):
        hits = rows[-1] & masks.get(word, 0)
        rows.append(((rows[-1] + hits) | (rows[-1] - hits)) & rows[0])
    while x < size and y < other_size:
        if one[x] == other[y]:
            length = 1
            while (
                x + length < size
                and y + length < other_size
                and one[x + length] == other[y + length]
            ):
                length += 1
            yield x, y, length
            x, y = x + length, y + length
        elif rows[size - x] >> (other_size - y - 1) & 1:
            y += 1
        else:
            x += 1


def lcs_word_matches(one: Sequence[bytes], other: Sequence[bytes]) -> Iterator[Match]:
    """A longest common subsequence, word by word."""
    return (
        (x + skip, y + skip, 1)
        for x, y, length in _lcs_runs(one, other)
        for skip in range(length)
    )


def _extend_alignment(
    one: Sequence[bytes], other: Sequence[bytes], edit_cost: float
) -> list[Match]:
    """Align two texts from their starts, a window at a time, for as long as matches outweigh edits."""
    matches: list[Match] = [(0, 0, 0)]
    while True:
        x = matches[-1][0] + matches[-1][2]
        y = matches[-1][1] + matches[-1][2]
        score = 0.0
        best = 0.0
        settled = len(matches)
        keep = len(matches)
        window = one[x : x + EXTENSION_WORDS]
        other_window = other[y : y + EXTENSION_WORDS]
        equal = _common_prefix_length(window, other_window)
        # Shorter runs never earn back the edit before them.
        if not _has_common_run(
            window[equal:], other_window[equal:], max(int(edit_cost), 1)
        ):
            window = other_window = window[:equal]
        for i, j, length in _lcs_runs(window, other_window):
            matches.append((x + i, y + j, length))
            score += 1 - edit_cost * _gap_edit_count(matches[-2], matches[-1])
            if score < best - EXTENSION_WORDS:
                break
            # Word by word, so that the rounding does not depend on where a run is cut.
            score = reduce(add, repeat(1.0, length - 1), score)
            if score > best:
                best, keep = score, len(matches)
        del matches[keep:]
        if keep == settled:
            return matches[1:]


def align(
    one: Sequence[bytes],
    other: Sequence[bytes],
    chain: Sequence[Match],
    edit_cost: float,
) -> list[Match]:
    """The blocks of equal words along a ``chain``: on its runs, in its gaps, and outwards from both ends."""
    x, y, _ = chain[0]
    leftwards = _extend_alignment(one[:x][::-1], other[:y][::-1], edit_cost)
    matches = [(x - i - size, y - j - size, size) for i, j, size in reversed(leftwards)]
    for run_x, run_y, length in chain:
        matches += [
            (x + i, y + j, 1)
            for i, j, _ in lcs_word_matches(one[x:run_x], other[y:run_y])
        ]
        x, y = run_x, run_y
        for is_equal, stretch in groupby(
            map(eq, one[x : x + length], other[y : y + length])
        ):
            size = len(list(stretch))
            if is_equal:
                matches.append((x, y, size))
            x, y = x + size, y + size
    matches += [
        (x + i, y + j, size)
        for i, j, size in _extend_alignment(one[x:], other[y:], edit_cost)
    ]
    return merge_diagonals(matches, 0)


def find_maximal_segments(
    blocks: Sequence[Match], edit_cost: float
) -> Iterator[Passage]:
    """The maximal stretches of an alignment, where a word earns 1 and an edit costs (Ruzzo and Tompa, 1999)."""
    # Each stretch: the running score before and after it, its first and last block, and the nearest
    # earlier stretch that starts lower.
    stretches: list[tuple[float, float, int, int, int]] = []
    score = 0.0
    for last, block in enumerate(blocks):
        low = score - (
            edit_cost * _gap_edit_count(blocks[last - 1], block) if last else 0
        )
        score = low + block[2]
        first = last
        lower = len(stretches) - 1
        while True:
            while lower >= 0 and stretches[lower][0] >= low:
                lower = stretches[lower][4]
            if lower < 0 or stretches[lower][1] >= score:
                break
            absorbed = lower
            low, _, first, _, lower = stretches[absorbed]
            del stretches[absorbed:]
        stretches.append((low, score, first, last, lower))
    for _, _, first, last, _ in stretches:
        inside = blocks[first : last + 1]
        matched = sum(block[2] for block in inside)
        edits = sum(map(_gap_edit_count, inside, inside[1:]))
        (x, y, _), (last_x, last_y, length) = inside[0], inside[-1]
        yield Passage(
            x, last_x + length, y, last_y + length, matched / (matched + edits)
        )
