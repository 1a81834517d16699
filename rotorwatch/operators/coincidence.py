"""Group motors that repeatedly co-occur in the same time slots.

A blackout puts a large part of the fleet into one slot, making a self-join prohibitively expensive.
These hot slots are therefore never expanded into motor pairs. Motors with identical sets of hot slots form
a cohort that is linked and counted as a unit, and only slots of bounded size are self-joined.
Both paths give exact results.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from rotorwatch.operators.components import find_connected_components
from rotorwatch.operators.lookup import salted_left_join
from rotorwatch.sources.folders import materialize

HOT_SLOT_THRESHOLD = 32
NUM_SALT_BUCKETS = 1024
COHORTS_PER_TILE = 1000
SLOTS_PER_PRODUCT = 4096


class Links(NamedTuple):
    """Enough ``edges`` (a, b) to connect all linked motors, and partial ``counts`` that sum to each motor's degree."""

    edges: DataFrame
    counts: DataFrame


def _with_salt(rows: DataFrame) -> DataFrame:
    return rows.withColumn("salt", pmod(xxhash64("motor_id"), lit(NUM_SALT_BUCKETS)))


def _rename_for_self_join(rows: DataFrame, side: str, *columns: str) -> DataFrame:
    return rows.withColumnsRenamed(
        {"motor_id": side, **{name: f"{side}_{name}" for name in columns}}
    )


def _count_pairs_in_small_slots(df: DataFrame) -> DataFrame:
    """Self-join slots of bounded size and count the slots each motor pair (``a``, ``b``) shares as ``together``."""
    pairs_df = (
        _rename_for_self_join(df, "a")
        .join(_rename_for_self_join(df, "b"), "slot")
        .filter(col("a") < col("b"))
    )
    return pairs_df.groupBy("a", "b").agg(count("*").alias("together"))


def _compute_overlap_matrix(slot_lists: pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with the number of slots shared by each pair of lists."""
    lists = slot_lists.combine_chunks()
    row_idx = lists.value_parent_indices().to_numpy()
    slots, col_idx = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    overlap = np.zeros((len(lists), len(lists)), np.float32)
    for offset in range(0, len(slots), SLOTS_PER_PRODUCT):
        in_chunk = (offset <= col_idx) & (col_idx < offset + SLOTS_PER_PRODUCT)
        incidence = np.zeros(
            (len(lists), min(SLOTS_PER_PRODUCT, len(slots))), np.float32
        )
        incidence[row_idx[in_chunk], col_idx[in_chunk] - offset] = 1
        overlap += incidence @ incidence.T
    return overlap


def _compare_tiles(cohorts: pa.Table, min_shared: int) -> pa.Table:
    """Return each linked cohort's component root and number of linked motors within one tile pair."""
    tile_ids = cohorts["tile"].to_numpy()
    is_same_tile = cohorts["low_tile"][0] == cohorts["high_tile"][0]
    adjacency = (
        ~np.eye(len(tile_ids), dtype=bool)
        if is_same_tile
        else tile_ids[:, None] != tile_ids
    )
    adjacency &= _compute_overlap_matrix(cohorts["slots"]) >= min_shared

    roots = np.full(len(tile_ids), -1)
    linked_idx = np.flatnonzero(adjacency.any(axis=1))
    for start in linked_idx:
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    cohort_ids = cohorts["motor_id"]
    link_counts = adjacency[linked_idx] @ cohorts["motors"].to_numpy()
    return pa.table(
        {
            "cohort": cohort_ids.take(linked_idx),
            "root": cohort_ids.take(roots[linked_idx]),
            "partners": link_counts,
        }
    )


def _with_blocking_key(cohorts: DataFrame, min_shared: int) -> DataFrame:
    """Add the blocking key ``district``, such that cohorts in different blocks cannot be linked.

    Cohorts that share enough slots must share one outside the ``min_shared - 1`` largest slots of each
    (prefix filtering). A block is a connected component of cohorts that share these prefix slots.
    """
    prefix = F.slice("crowds.slot", 1, size("crowds") - min_shared + 1)
    prefixes_df = cohorts.select("motor_id", explode(prefix).alias("slot"))
    min_ids_df = prefixes_df.groupBy("slot").agg(F.min("motor_id").alias("b"))
    edges_df = _rename_for_self_join(
        salted_left_join(_with_salt(prefixes_df), min_ids_df, "slot", "salt"), "a"
    )
    components_df = find_connected_components(edges_df).toDF("motor_id", "district")
    return cohorts.join(components_df, "motor_id", "left").withColumn(
        "district", coalesce("district", "motor_id")
    )


def build_tile_pairs(cohorts: DataFrame, min_shared: int) -> DataFrame:
    """Replicate each cohort and its ``slots`` once per tile in its block, regardless of its slot count."""
    blocked_df = materialize(_with_blocking_key(cohorts, min_shared))
    tile_counts_df = blocked_df.groupBy("district").agg(
        ceil(count("*") / COHORTS_PER_TILE).alias("tiles")
    )
    return (
        salted_left_join(_with_salt(blocked_df), tile_counts_df, "district", "salt")
        .withColumn("tile", pmod(F.hash("motor_id"), "tiles"))
        .withColumn("other_tile", explode(sequence(lit(0), col("tiles") - 1)))
        .select(
            "district",
            least("tile", "other_tile").alias("low_tile"),
            greatest("tile", "other_tile").alias("high_tile"),
            "tile",
            "motor_id",
            "motors",
            col("crowds.slot").alias("slots"),
        )
    )


def _compare_cohorts(cohorts: DataFrame, min_shared: int) -> DataFrame:
    """Return edges (``cohort``, ``root``) connecting linked cohorts, with partial linked-motor counts in ``partners``.

    Each tile pair is compared with a matrix product and yields one row per cohort, not one per link.
    """
    tile_pair_groups = build_tile_pairs(cohorts, min_shared).groupBy(
        "district", "low_tile", "high_tile"
    )
    return tile_pair_groups.applyInArrow(
        lambda group: _compare_tiles(group, min_shared),
        "cohort STRING, root STRING, partners BIGINT",
    )


def _find_hot_slot_links(motor_hot_slots: DataFrame, min_shared: int) -> Links:
    """Find the links formed by hot slots alone. Each cohort is identified by its minimum motor ID."""
    eligible_df = motor_hot_slots.filter(size("crowds") >= min_shared)
    cohorts_df = eligible_df.groupBy("crowds").agg(
        F.min("motor_id").alias("motor_id"), count("*").alias("motors")
    )
    members_df = materialize(
        salted_left_join(
            _with_salt(eligible_df),
            _rename_for_self_join(cohorts_df, "cohort"),
            "crowds",
            "salt",
        ).drop("crowds")
    )
    cohort_links_df = materialize(_compare_cohorts(cohorts_df, min_shared))
    external_counts_df = cohort_links_df.groupBy("cohort").agg(
        F.sum("partners").alias("outside")
    )
    link_count = col("motors") - 1 + coalesce("outside", lit(0))
    return Links(
        cohort_links_df.select("cohort", "root")
        .union(members_df.select("motor_id", "cohort"))
        .toDF("a", "b"),
        salted_left_join(members_df, external_counts_df, "cohort", "salt").select(
            "motor_id", link_count.alias("links")
        ),
    )


def _pairs_to_links(pairs: DataFrame) -> Links:
    edges_df = materialize(pairs.select("a", "b"))
    return Links(
        edges_df,
        edges_df.select(
            explode(array("a", "b")).alias("motor_id"), lit(1).alias("links")
        ),
    )


def _find_links(
    occurrences: DataFrame, min_shared: int, hot_slot_threshold: int
) -> Links:
    hot_slots_df = (
        occurrences.groupBy("slot")
        .agg(count("*").alias("size"))
        .filter(col("size") > hot_slot_threshold)
    )
    if hot_slots_df.isEmpty():
        return _pairs_to_links(
            _count_pairs_in_small_slots(occurrences).filter(
                col("together") >= min_shared
            )
        )

    joined_df = materialize(
        salted_left_join(_with_salt(occurrences), hot_slots_df, "slot", "salt")
    )
    motor_hot_slots_df = materialize(
        joined_df.filter(col("size").isNotNull())
        .groupBy("motor_id")
        .agg(sort_array(collect_list(struct("size", "slot"))).alias("crowds"))
    )
    hot_overlap = coalesce(
        array_size(array_intersect("a_crowds.slot", "b_crowds.slot")), lit(0)
    )
    pairs_df = _count_pairs_in_small_slots(
        joined_df.filter(col("size").isNull()).select("motor_id", "slot")
    )
    pairs_df = materialize(
        pairs_df.withColumn("salt", pmod(xxhash64("a", "b"), lit(NUM_SALT_BUCKETS)))
    )
    for side in ("a", "b"):
        pairs_df = salted_left_join(
            pairs_df,
            _rename_for_self_join(motor_hot_slots_df, side, "crowds"),
            side,
            "salt",
        )
    pair_links = _pairs_to_links(
        pairs_df.filter(
            (hot_overlap < min_shared) & (hot_overlap + col("together") >= min_shared)
        )
    )
    hot_slot_links = _find_hot_slot_links(motor_hot_slots_df, min_shared)
    return Links(
        pair_links.edges.union(hot_slot_links.edges),
        pair_links.counts.union(hot_slot_links.counts),
    )


def find_coincidence_groups(
    occurrences: DataFrame,
    min_shared: int,
    hot_slot_threshold: int = HOT_SLOT_THRESHOLD,
) -> DataFrame:
    """Link motors that share at least ``min_shared`` distinct ``slot`` values, and group them by connected component.

    Returns every motor with its ``group_id`` (the group's minimum motor ID), the ``group_size`` and its number
    of direct ``links``. A slot is hot if it contains more than ``hot_slot_threshold`` motors.
    """
    distinct_df = materialize(occurrences.select("motor_id", "slot").distinct())
    links = _find_links(distinct_df, min_shared, hot_slot_threshold)
    motor_groups_df = materialize(
        distinct_df.select(
            "motor_id", col("motor_id").alias("group_id"), lit(0).alias("links")
        )
        .unionByName(links.counts, allowMissingColumns=True)
        .unionByName(
            find_connected_components(links.edges).toDF("motor_id", "group_id"),
            allowMissingColumns=True,
        )
        .groupBy("motor_id")
        .agg(F.min("group_id").alias("group_id"), F.sum("links").alias("links"))
    )
    group_sizes_df = motor_groups_df.groupBy("group_id").agg(
        count("*").alias("group_size")
    )
    joined_df = salted_left_join(
        _with_salt(motor_groups_df), group_sizes_df, "group_id", "salt"
    )
    return joined_df.select("motor_id", "group_id", "group_size", "links")
