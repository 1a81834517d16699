"""Executor-side pivot index search: count shared pivots within posting list tiles and verify candidate pairs."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rotorwatch.llm import graph
from rotorwatch.llm.arrays import (
    binary_array,
    byte_view,
    sizes_to_offsets,
    run_starts,
    rebatch_by_key,
)

# Limits how many of a tile's pairs are held in memory at once.
MAX_PAIRS_PER_BATCH = 1 << 20

# Added to each quantisation error bound to allow for floating-point rounding in later calculations.
ROUNDING_TOLERANCE = 1e-6

# Each posting belongs to one ``block`` of its pivot's posting list. A tile compares blocks ``low`` and ``high``.
TILE_BLOCK_KEY = ["pivot", "low", "high", "block"]

# Per tile and vector ``a``: its connected component's root ``b``, its link count, and whether any pair is ambiguous.
TILE_RESULT_SCHEMA = f"{graph.EDGE_SCHEMA}, links BIGINT, in_doubt BOOLEAN, pivot INT, low BIGINT, high BIGINT, block BIGINT"


def normalise_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dimensions`` components and return them as L2-normalised matrix rows."""
    padded = (
        pc.list_slice(vectors, 0, dimensions, return_fixed_size_list=True)
        .flatten()
        .fill_null(0)
    )
    matrix = padded.to_numpy().astype(np.float64).reshape(-1, dimensions)
    epsilon = np.finfo(np.float64).smallest_subnormal
    matrix /= np.maximum(np.abs(matrix).max(axis=1, keepdims=True), epsilon)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), epsilon)


def quantise_vectors(vectors: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Quantise finite, non-zero vectors to int8 and return the codes with their error bounds.

    After L2 normalisation, the distance between a vector and its code is at most the error bound.
    """
    sizes = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = sizes_to_offsets(sizes)

    def compute_norms(components: np.ndarray) -> np.ndarray:
        return np.sqrt(np.add.reduceat(components**2, offsets[:-1]))

    scaled = (
        values
        / np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), sizes)
        * np.iinfo(np.int8).max
    )
    codes = np.rint(scaled)
    errors = scaled / np.repeat(compute_norms(scaled), sizes) - codes / np.repeat(
        compute_norms(codes), sizes
    )
    return binary_array(codes.astype(np.int8), offsets), (
        compute_norms(errors) + ROUNDING_TOLERANCE
    ).astype(np.float32)


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, left_mask: np.ndarray | bool = True
) -> np.ndarray:
    """Count the pivots shared by each pair of left and right permutations, restricted to ``left_mask``."""
    pivots = np.unique(left)
    pivot_to_index = np.zeros(max(pivots[-1], right.max()) + 1, np.int32)
    pivot_to_index[pivots] = np.arange(1, len(pivots) + 1)
    membership = np.zeros((len(pivots) + 1, len(right)), np.uint8)
    membership[pivot_to_index[right], np.arange(len(right))[:, None]] = 1
    membership[0] = 0
    return membership[pivot_to_index[left] * left_mask].sum(axis=1, dtype=np.uint8)


def _iter_candidate_pairs(
    tile: pa.RecordBatch, posted: int, min_shared: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (low block indices, high block indices, candidate pair mask), processing the low block in chunks."""
    pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
    block = tile["block"].to_numpy()
    core = tile["core"].to_numpy()
    permutation = tile["permutation"].flatten().to_numpy().reshape(len(tile), -1)
    indexed_pivots = permutation[:, :posted]
    low_indices = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    if not len(right):
        return
    chunk_size = math.ceil(MAX_PAIRS_PER_BATCH / len(right))
    for left in (
        low_indices[start : start + chunk_size]
        for start in range(0, len(low_indices), chunk_size)
    ):
        candidate_mask = _count_shared_pivots(
            permutation[left], permutation[right]
        ) >= min(min_shared, permutation.shape[1])
        # Deduplicate pairs that occur in several posting lists by keeping them only under the smallest pivot.
        candidate_mask &= (
            _count_shared_pivots(
                indexed_pivots[left],
                indexed_pivots[right],
                indexed_pivots[left] < pivot,
            )
            == 0
        )
        candidate_mask &= (core[left, None] < 0) | (core[left, None] != core[right])
        if low == high:
            candidate_mask &= left[:, None] < right
        if candidate_mask.any():
            yield left, right, candidate_mask


def _search_tile(
    tile: pa.RecordBatch, threshold: float, posted: int, min_shared: int
) -> pa.RecordBatch:
    """Find links confirmed by the quantised codes or, if the tile has a ``vector`` column, resolve ambiguous pairs.

    Dot products of codes are integers, so both passes over a tile agree exactly on which pairs are ambiguous.
    """
    node_ids, copy_counts, error_bounds = (
        tile[name].to_numpy() for name in ("node", "copies", "slack")
    )
    codes = (
        byte_view(tile["code"])[0]
        .view(np.int8)
        .reshape(len(tile), -1)
        .astype(np.float64)
    )
    unit_vectors = (
        normalise_vectors(tile["vector"], codes.shape[1])
        if "vector" in tile.schema.names
        else None
    )
    norms = np.linalg.norm(codes, axis=1)
    max_distance = math.sqrt(2 - 2 * threshold)

    link_counts = np.zeros(len(tile), np.int64)
    needs_exact_check = np.zeros(len(tile), bool)
    members = roots = np.zeros(0, np.int64)
    for left, right, candidate_mask in _iter_candidate_pairs(tile, posted, min_shared):
        rows, columns = np.nonzero(candidate_mask)
        a, b = left[rows], right[columns]
        cosines = (codes[left] @ codes[right].T)[rows, columns] / (norms[a] * norms[b])
        excess_distance = np.sqrt(np.maximum(0, 2 - 2 * cosines)) - max_distance
        is_ambiguous = np.abs(excess_distance) <= error_bounds[a] + error_bounds[b]
        if unit_vectors is None:
            is_match = ~is_ambiguous & (excess_distance < 0)
            needs_exact_check[a[is_ambiguous]] = needs_exact_check[b[is_ambiguous]] = (
                True
            )
        else:
            is_match = is_ambiguous & (
                (unit_vectors[left] @ unit_vectors[right].T)[rows, columns] >= threshold
            )
        a, b = a[is_match], b[is_match]
        link_counts += (
            np.bincount(a, copy_counts[b], len(tile))
            + np.bincount(b, copy_counts[a], len(tile))
        ).astype(np.int64)
        members, roots = graph.to_star_edges(np.append(a, members), np.append(b, roots))

    root_ids = node_ids.copy()
    root_ids[members] = node_ids[roots]
    result = {
        "a": node_ids,
        "b": root_ids,
        "links": link_counts,
        "in_doubt": needs_exact_check,
    } | {name: tile[name] for name in TILE_BLOCK_KEY}
    return pa.record_batch(result).filter((link_counts > 0) | needs_exact_check)


def search_tiles(
    threshold: float, posted: int, min_shared: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each tile and yield ``TILE_RESULT_SCHEMA`` batches. Input postings must be sorted by ``tile``."""
    for batch in rebatch_by_key(batches, "tile"):
        bounds = pairwise([*run_starts(batch["tile"].to_numpy()).tolist(), len(batch)])
        tiles = (batch[start:stop] for start, stop in bounds if stop - start > 1)
        if results := [
            _search_tile(tile, threshold, posted, min_shared) for tile in tiles
        ]:
            yield pa.concat_batches(results)
