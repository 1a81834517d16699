"""Distributed Theil-Sen estimator: the exact median of all pairwise slopes per key.

Each key's points are hashed into blocks. Every pair of blocks forms a tile, whose slopes one task computes
as an array. The first pass emits only a few quantiles per tile, from which Spark derives tight bounds on
the median. The second pass only counts the slopes outside those bounds, and Spark ranks the ones inside.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from rotorwatch.operators.lookup import salted_left_join
from rotorwatch.sources.folders import materialize

POINTS_PER_BLOCK = 1024
QUANTILES_PER_TILE = 256
NUM_SALT_BUCKETS = 64


def _build_tiles(points: DataFrame) -> DataFrame:
    block_counts = points.groupBy("key").agg(
        ceil(count("*") / POINTS_PER_BLOCK).alias("blocks")
    )
    joined = salted_left_join(
        points.withColumn("salt", pmod(F.hash("x"), lit(NUM_SALT_BUCKETS))),
        block_counts,
        "key",
        "salt",
    )
    block_points = collect_list(struct("x", "y")).alias("points")
    blocks = joined.groupBy(
        "key", "blocks", pmod(F.hash("x"), "blocks").alias("block")
    ).agg(block_points)
    block_pairs = blocks.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    low = least("block", "other")
    high = greatest("block", "other")
    side_points = (
        first(when(col("block") == block_id, col("points")), ignorenulls=True)
        for block_id in (low, high)
    )
    tiles = (
        block_pairs.groupBy("key", low, high)
        .agg(*side_points)
        .toDF("key", "low", "high", "lefts", "rights")
    )
    return tiles.dropna(subset=["lefts", "rights"])


def _compute_pairwise_slopes(tile: pa.StructScalar) -> np.ndarray:
    left_x, left_y, right_x, right_y = (
        tile[side].values.field(axis).to_numpy()
        for side in ("lefts", "rights")
        for axis in "xy"
    )
    dx = right_x - left_x[:, None]
    pair_mask = dx > 0 if tile["low"] == tile["high"] else dx != 0
    return (right_y - left_y[:, None])[pair_mask] / dx[pair_mask]


def _bin_slopes_by_quantile(tile: pa.StructScalar) -> tuple[np.ndarray, ...]:
    """Split the tile's slopes into equal-frequency bins and return each bin's minimum, maximum and count."""
    slopes = np.sort(_compute_pairwise_slopes(tile))
    bin_offsets = np.unique(
        np.linspace(0, len(slopes), QUANTILES_PER_TILE + 1).astype(np.int64)
    )
    return slopes[bin_offsets[:-1]], slopes[bin_offsets[1:] - 1], np.diff(bin_offsets)


def _count_clipped_slopes(tile: pa.StructScalar) -> tuple[np.ndarray, ...]:
    """Clip the tile's slopes to the median bounds and return one bin (minimum, maximum, count) per distinct value."""
    clipped = np.clip(
        _compute_pairwise_slopes(tile), tile["least"].as_py(), tile["greatest"].as_py()
    )
    values, counts = np.unique(clipped, return_counts=True)
    return values, values, counts


def _find_median_bounds(
    tiles: DataFrame, bin_slopes: Callable[[pa.StructScalar], tuple[np.ndarray, ...]]
) -> DataFrame:
    """Return the tightest ``least`` and ``greatest`` bounds on each key's middle slopes that the bins allow."""

    def summarise_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_struct_array():
                bins = dict(zip(("least", "greatest", "size"), bin_slopes(tile)))
                yield pa.record_batch(
                    {"key": pa.repeat(tile["key"], len(bins["size"])), **bins}
                )

    def mask_below_rank(name: str, doubled_rank: Column) -> Column:
        return when(
            2 * F.sum("size").over(Window.partitionBy("key").orderBy(name))
            >= doubled_rank,
            col(name),
        ).alias(name)

    schema = f"key {tiles.schema['key'].dataType.simpleString()}, least DOUBLE, greatest DOUBLE, size BIGINT"
    total = F.sum("size").over(Window.partitionBy("key"))
    bins = tiles.mapInArrow(summarise_tiles, schema)
    candidates = bins.select(
        "key", mask_below_rank("least", total), mask_below_rank("greatest", total + 1)
    )
    return candidates.groupBy("key").agg(
        *(F.min(name).alias(name) for name in ("least", "greatest"))
    )


def compute_median_slopes(points: DataFrame) -> DataFrame:
    """Return the median ``slope`` per ``key`` with two or more points. Requires finite (``x``, ``y``), x unique per key."""
    tiles = materialize(_build_tiles(points))
    exact_bounds = _find_median_bounds(
        tiles.join(
            _find_median_bounds(tiles, _bin_slopes_by_quantile), "key"
        ).repartition("key", "low", "high"),
        _count_clipped_slopes,
    )
    return exact_bounds.select(
        "key", ((col("least") + col("greatest")) / 2).alias("slope")
    )
