"""Enhanced suffix array over one task's portion of the corpus (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from rotorwatch.llm.arrays import sizes_to_offsets, concat_ranges

# A symbol is a byte value plus one; zero is the end-of-text sentinel. Wider items use their rank instead of the byte.
SYMBOL_BITS = 9
KEY_BITS = 63


def _prefix_ranks(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Rank all suffixes by their first ``width`` symbols, for increasing widths. Ranks are 0 past a text's end.

    Each sort key packs as many ranks from the previous level as fit, followed by the suffix position, because
    sorting plain integers is several times faster than an argsort.
    """
    levels = [(1, symbols)]
    rank_bits = max(SYMBOL_BITS, int(symbols.max()).bit_length())
    positions = np.arange(len(symbols))
    position_bits = len(symbols).bit_length()
    while levels[-1][0] < suffix_lengths.max():
        width, ranks = levels[-1]
        ranks_per_key = (KEY_BITS - position_bits) // rank_bits
        if ranks_per_key < 2:
            raise ValueError("a bucket holds over 2 MB of excerpts; allow it fewer")
        keys = ranks.astype(np.int64)
        for shift in range(width, ranks_per_key * width, width):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:] * (suffix_lengths[:-shift] > shift)
        keys = np.sort(keys << position_bits | positions)
        sorted_ranks = np.cumsum(
            (keys[1:] ^ keys[:-1]) >> position_bits > 0, dtype=np.int32
        )
        ranks = np.zeros(len(keys), np.int32)
        ranks[keys[1:] & (1 << position_bits) - 1] = sorted_ranks
        levels.append((ranks_per_key * width, ranks))
        rank_bits = int(sorted_ranks[-1]).bit_length()
    return levels


def _common_prefix_lengths(
    levels: list[tuple[int, np.ndarray]],
    a: np.ndarray,
    b: np.ndarray,
    limit: np.ndarray,
) -> np.ndarray:
    """Compute longest common prefix (LCP) lengths for the suffixes at ``a`` and ``b``, using decreasing step sizes."""
    lcp = np.zeros(len(a), np.int64)
    for width, ranks in reversed(levels):
        active = np.flatnonzero(lcp < limit)
        while len(active):
            active = active[
                ranks[a[active] + lcp[active]] == ranks[b[active] + lcp[active]]
            ]
            lcp[active] += width
            active = active[lcp[active] < limit[active]]
    return np.minimum(lcp, limit)


@dataclass(frozen=True, eq=False)
class SuffixArray:
    """Sorted suffixes of at least ``min_length`` bytes from a collection of texts, stored as parallel arrays.

    Each suffix begins at offset ``start`` in the text with index ``text``, has ``length`` bytes and shares a
    prefix of ``lcp`` bytes with the previous suffix. ``left`` is the preceding symbol, or 0 at the start of a text.
    ``copied`` is true if its text represents several identical texts. For items wider than a byte, offsets and
    lengths are measured in items.
    """

    min_length: int
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    lcp: np.ndarray
    left: np.ndarray
    copied: np.ndarray

    @classmethod
    def build(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        is_duplicated: np.ndarray,
        min_length: int,
    ) -> Self:
        """Build a suffix array of the texts in ``data``, split at ``offsets``. Each must be at least ``min_length`` long."""
        sizes = np.diff(offsets)
        items = data if data.itemsize == 1 else np.unique(data, return_inverse=True)[1]
        symbols = np.append(items.astype(np.int32) + 1, 0)
        suffix_lengths = np.append(
            np.repeat(offsets[1:], sizes) - np.arange(len(data)), 0
        )
        levels = _prefix_ranks(symbols, suffix_lengths)

        suffix_counts = sizes - min_length + 1
        positions = concat_ranges(offsets[:-1], suffix_counts)
        order = np.argsort(levels[-1][1][positions])
        positions = positions[order]
        text_idx = np.repeat(np.arange(len(sizes)), suffix_counts)[order]
        start = positions - offsets[text_idx]
        length = suffix_lengths[positions]
        lcp = np.append(
            0,
            _common_prefix_lengths(
                levels,
                positions[:-1],
                positions[1:],
                np.minimum(length[:-1], length[1:]),
            ),
        )
        return cls(
            min_length,
            text_idx,
            start,
            length,
            lcp,
            symbols[positions - 1] * (start > 0),
            is_duplicated[text_idx],
        )

    def _diverse_subtrees(self) -> np.ndarray:
        """Return the suffix indices of the outermost LCP intervals that are left-diverse.

        The other intervals can be pruned because none of their descendants can be left-diverse.
        """
        continues_interval = self.lcp >= self.min_length
        interval_starts = np.flatnonzero(~continues_interval)
        sizes = np.diff(interval_starts, append=len(continues_interval))
        is_left_diverse = np.logical_or.reduceat(
            (self.left == 0)
            | (continues_interval & (self.left != np.roll(self.left, 1))),
            interval_starts,
        )
        is_candidate = is_left_diverse & ((sizes > 1) | self.copied[interval_starts])
        return concat_ranges(interval_starts[is_candidate], sizes[is_candidate])

    def maximal_repeats(self) -> Iterator[tuple[int, int, int]]:
        """Yield (length, first, stop) for each maximal repeat, which occurs at suffixes ``first`` to ``stop - 1``.

        Traverses the LCP interval tree with a stack of open intervals. Every interval is right-maximal. Each
        tracks the symbol that precedes all its suffixes, or 0 once they differ, and only in that case is it also
        left-maximal.
        """
        candidates = self._diverse_subtrees()
        next_lcps = np.append(self.lcp[1:], 0)[candidates]
        next_lcps[next_lcps < self.min_length] = 0
        # A duplicated text is itself a repeat. Emit it here unless a wider interval of the same length reports it.
        is_singleton = (
            self.copied[candidates]
            & (self.left[candidates] == 0)
            & (np.maximum(self.lcp[candidates], next_lcps) < self.length[candidates])
        )
        yield from zip(
            self.length[candidates[is_singleton]].tolist(),
            candidates[is_singleton].tolist(),
            (candidates[is_singleton] + 1).tolist(),
        )

        stack = [[0, 0, 0]]
        for suffix_idx, next_lcp, left in zip(
            candidates.tolist(), next_lcps.tolist(), self.left[candidates].tolist()
        ):
            first = suffix_idx
            while next_lcp < stack[-1][0]:
                length, first, interval_left = stack.pop()
                left = left if left == interval_left else 0
                if not left:
                    yield length, first, suffix_idx + 1
            if next_lcp > stack[-1][0]:
                stack.append([next_lcp, first, left])
            elif left != stack[-1][2]:
                stack[-1][2] = 0

    def covered(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the union of all maximal repeat occurrences as merged spans (text, start, end)."""
        longest_repeat = np.zeros(len(self.text), np.int64)
        for length, first, stop in self.maximal_repeats():
            np.maximum(
                longest_repeat[first:stop], length, out=longest_repeat[first:stop]
            )
        matches = np.flatnonzero(longest_repeat)
        matches = matches[np.lexsort((self.start[matches], self.text[matches]))]
        text_idx = self.text[matches]
        start = self.start[matches]
        end = self.start[matches] + longest_repeat[matches]
        text_offset = text_idx * (self.length.max() + 1)
        run_starts = np.flatnonzero(
            start + text_offset
            > np.append(-1, np.maximum.accumulate(end + text_offset))[:-1]
        )
        return (
            text_idx[run_starts],
            start[run_starts],
            np.maximum.reduceat(end, run_starts),
        )

    def occurrences(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return all maximal repeat occurrences as spans (text, start, end), plus offsets grouping them by repeat."""
        length, first, stop = (
            np.array(list(self.maximal_repeats()), np.int64).reshape(-1, 3).T
        )
        indices = concat_ranges(first, stop - first)
        return (
            self.text[indices],
            self.start[indices],
            self.start[indices] + np.repeat(length, stop - first),
            sizes_to_offsets(stop - first),
        )
