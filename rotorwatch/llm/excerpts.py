"""Split texts into overlapping excerpts, so that identical byte windows always land in the same bucket.

A window's bucket is the minimum hash of the shorter substrings (anchors) it contains, as in winnowing. The
bucket depends only on the window's bytes, and rarely changes between adjacent windows.
An excerpt covers consecutive windows with the same bucket, and each window belongs to exactly one excerpt.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from rotorwatch.llm.arrays import concat_ranges, run_starts

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Excerpts(NamedTuple):
    """Excerpts as parallel arrays. ``echoed`` marks those whose anchor repeats, possibly within the same excerpt."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    bucket: np.ndarray
    echoed: np.ndarray


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining progressively longer spans, which may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    hashes = first >> np.uint64(29)
    hashes ^= first
    hashes *= HASH_MULTIPLIER
    hashes += second
    return hashes


def cut(
    data: np.ndarray, offsets: np.ndarray, window: int, anchors_per_window: int
) -> Excerpts:
    """Split the texts delimited by ``offsets`` in ``data`` into excerpts. Each text must span at least one window."""
    anchors = _sliding_reduce(
        data + HASH_MULTIPLIER, window - anchors_per_window + 1, _combine_hashes
    )
    buckets = _sliding_reduce(anchors, anchors_per_window, np.minimum)

    starts = np.union1d(run_starts(buckets), offsets[:-1])
    rows = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(buckets)), offsets[rows + 1] - window + 1
    )
    # Periodic text stays in one bucket for its whole length. Splitting it to normal size gives mostly identical chunks.
    n_chunks = np.maximum(0, -((starts - stops) // anchors_per_window))
    starts = np.repeat(starts, n_chunks) + anchors_per_window * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    rows = np.repeat(rows, n_chunks)
    stops = np.minimum(np.repeat(stops, n_chunks), starts + anchors_per_window)

    is_minimiser = anchors == _sliding_reduce(
        np.pad(buckets, anchors_per_window - 1), anchors_per_window, np.maximum
    )
    minimisers, counts = np.unique(anchors[is_minimiser], return_counts=True)
    repeated = counts[np.searchsorted(minimisers, buckets[starts])] > 1
    return Excerpts(
        rows,
        starts - offsets[rows],
        stops - starts + window - 1,
        buckets[starts].view(np.int64),
        repeated,
    )
