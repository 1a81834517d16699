"""Near-duplicate detection for embeddings, using a pivot-permutation index.

A vector's signature is its nearest pivots, in order, and it is added to the posting lists of the first few.
Two vectors in a list are candidates if their signatures share enough pivots, and candidates are verified by
double-precision cosine similarity. There are no false positives, but a few edges near the threshold can be missed.

Tasks return edge counts and a spanning forest instead of all pairs. Identical vectors are indexed once. Vectors
within half the threshold angle of a pivot (its core) form a clique, so their edges are counted without comparisons.
Long posting lists are split into blocks, and each pair of blocks is processed as a separate tile.

Postings store vectors quantised to one byte per component, with an error bound that decides most pairs exactly.
Only vectors in a pair too close to the threshold are fetched at full precision, for a second pass over their tile.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rotorwatch.functions.columns import is_finite
from rotorwatch.llm import graph
from rotorwatch.llm.pivot_tiles import (
    TILE_RESULT_SCHEMA,
    TILE_BLOCK_KEY,
    quantise_vectors,
    search_tiles,
    normalise_vectors,
)
from rotorwatch.llm.rows import bounded_sample, salted_join
from rotorwatch.sources.folders import materialize

COSINE_THRESHOLD = 0.93

# Memory limits, as element counts, for the pivot sample and for a task's score matrix.
SAMPLE_VALUES = 1 << 23
MAX_SCORES_PER_BATCH = 1 << 22

# Posting lists up to this size, or this multiple of the mean size, are not split unless they exceed ``block_size``.
SHORT_POSTING_LIST_SIZE = 512
POSTING_LIST_SKEW_RATIO = 4

# Number of hash slots for posting lists, which let tasks identify long lists without a join.
POSTING_LIST_SLOTS = 1 << 14

CONTENT_KEY = ["digest", "check"]
POSTING_LIST_KEY = ["label", "dimensions", "pivot"]


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    A vector's signature has ``described`` pivots, and it is indexed under the first ``posted``; candidates must share
    ``min_shared``. Pivots are chosen from a sample of ``pivots_per_root`` times the square root of the vector count,
    capped at ``max_pivots``. Long posting lists are split into blocks of up to about ``block_size`` vectors.
    """

    described: int = 12
    posted: int = 6
    min_shared: int = 3
    pivots_per_root: int = 2
    max_pivots: int = 32_768
    block_size: int = 8192


def _choose_pivots(
    distinct: DataFrame, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Cluster a sample of vectors around well-separated seeds and return the centroids as pivots.

    With many pivots inside one cluster of near-duplicates, noise would determine which of them are nearest.
    """
    count, dim = distinct.agg(
        F.count("*"), mode(F.size("vector"), deterministic=True)
    ).first()
    dim = dim or 1
    sample_size = max(
        1,
        min(
            index.pivots_per_root * math.isqrt(count),
            index.max_pivots,
            SAMPLE_VALUES // dim,
        ),
    )
    sample = (
        bounded_sample(distinct, sample_size, "digest")
        .select(F.slice("vector", 1, dim))
        .toArrow()
    )
    if not len(sample):
        return np.ones((1, 1))
    unit_vectors = normalise_vectors(sample[0].combine_chunks(), dim)
    merge_threshold = math.cos(min(2 * math.acos(threshold), math.pi / 3))
    seeds = np.zeros_like(unit_vectors)
    sums = np.zeros_like(unit_vectors)
    n_pivots = 0
    for vector in unit_vectors:
        scores = seeds[:n_pivots] @ vector
        if n_pivots and scores.max() >= merge_threshold:
            sums[scores.argmax()] += vector
        else:
            seeds[n_pivots] = sums[n_pivots] = vector
            n_pivots += 1
    return sums[:n_pivots] / np.maximum(
        np.linalg.norm(sums[:n_pivots], axis=1, keepdims=True), 1
    )


def _pivot_signature(pivots: np.ndarray, threshold: float, index: PivotIndex) -> Column:
    """Compute a vector's nearest-pivot ``permutation``, its ``core`` pivot (-1 if none) and its quantised code."""
    n_nearest = min(index.described, len(pivots))
    dim = pivots.shape[1]
    core_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        scores = normalise_vectors(vectors, dim) @ pivots.T
        nearest = np.argpartition(-scores, n_nearest - 1, axis=1)[:, :n_nearest]
        order = np.lexsort((nearest, -np.take_along_axis(scores, nearest, axis=1)))
        nearest = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
        in_core = (scores.max(axis=1) >= core_cosine) & (
            pc.list_value_length(vectors).to_numpy() == dim
        )
        core = np.where(in_core, nearest[:, 0], np.int32(-1))
        fields = pa.array(list(nearest)), core, *quantise_vectors(vectors)
        return pa.StructArray.from_arrays(
            fields, ["permutation", "core", "code", "slack"]
        )

    @arrow_udf("permutation ARRAY<INT>, core INT, code BINARY, slack FLOAT")
    def signature_udf(vectors: pa.Array) -> pa.Array:
        step = max(1, MAX_SCORES_PER_BATCH // max(pivots.shape))
        return pa.concat_arrays(
            [
                compute_signatures(vectors[i : i + step])
                for i in range(0, len(vectors), step)
            ]
        )

    return signature_udf("vector")


def _split_posting_lists(
    postings: DataFrame, list_stats: DataFrame, block_size: int
) -> DataFrame:
    """Assign each posting to a ``block`` and replicate it to every tile (``low``, ``high``) containing that block.

    The largest core in a list occupies the last blocks, which are not paired with each other.
    """
    with_stats = salted_join(postings, list_stats, POSTING_LIST_KEY, ["node"], "inner")
    core_size = coalesce("largest.count", lit(0))
    non_core_blocks, core_blocks = (
        ceil(size / block_size) for size in (col("size") - core_size, core_size)
    )
    in_core = col("core").eqNullSafe(col("largest.core"))
    node_hash = xxhash64("node")
    block = when(in_core, non_core_blocks + pmod(node_hash, core_blocks)).otherwise(
        pmod(node_hash, non_core_blocks)
    )
    n_partners = when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks)
    partner_block = explode(sequence(lit(0), n_partners - 1)).alias("partner")
    paired = with_stats.filter(n_partners > 0).select(
        *postings.columns, block.alias("block"), partner_block
    )
    tile_cols = least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    return paired.select(*postings.columns, *tile_cols, "block")


def _assign_tiles(nodes: DataFrame, index: PivotIndex) -> DataFrame:
    """Build postings with their ``TILE_BLOCK_KEY``. A normal-sized list forms a single tile and skips the join."""
    pivot = explode(F.slice("permutation", 1, index.posted)).alias("pivot")
    postings = nodes.select("*", pivot)
    largest_core = F.max(when(col("core") >= 0, struct("count", "core")))
    stats = (
        postings.groupBy(*POSTING_LIST_KEY, "core").count().groupBy(POSTING_LIST_KEY)
    )
    stats = materialize(
        stats.agg(F.sum("count").alias("size"), largest_core.alias("largest")).filter(
            "size > 1"
        )
    )
    mean_size = stats.agg(avg("size")).first()[0] or 0
    block_size = min(
        index.block_size,
        max(SHORT_POSTING_LIST_SIZE, math.ceil(POSTING_LIST_SKEW_RATIO * mean_size)),
    )

    # The slot set is bounded however many lists are long. A colliding short list is also split, into a single block.
    slot = pmod(F.hash(*POSTING_LIST_KEY), lit(POSTING_LIST_SLOTS))
    is_long = slot.isin(
        stats.filter(col("size") > block_size).agg(collect_set(slot)).first()[0]
    )
    unsplit = postings.filter(~is_long).withColumns(
        dict.fromkeys(("low", "high", "block"), lit(0).cast("long"))
    )
    return unsplit.unionByName(
        _split_posting_lists(
            postings.filter(is_long), stats.filter(is_long), block_size
        )
    )


def _search_tiles(tiles: DataFrame, threshold: float, index: PivotIndex) -> DataFrame:
    """Search every tile for similar pairs and return rows with ``TILE_RESULT_SCHEMA``."""
    key = [*POSTING_LIST_KEY, "low", "high"]
    by_tile = (
        tiles.repartition(*key)
        .withColumn("tile", xxhash64(*key))
        .drop("label")
        .sortWithinPartitions("tile")
    )
    return by_tile.mapInArrow(
        partial(search_tiles, threshold, index.posted, index.min_shared),
        TILE_RESULT_SCHEMA,
    )


def _find_verified_edges(
    nodes: DataFrame, vectors: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return, per tile and matched vector ``a``, an edge count ``links`` and a vector ``b`` in the same component."""
    quantised_results = materialize(
        _search_tiles(_assign_tiles(nodes, index), threshold, index)
    )
    ambiguous = materialize(
        quantised_results.filter("in_doubt").select(
            col("a").alias("node"), *TILE_BLOCK_KEY
        )
    )
    exact_results = _search_tiles(
        ambiguous.join(nodes, "node").join(vectors, "node"), threshold, index
    )
    return (
        quantised_results.union(exact_results)
        .filter("links > 0")
        .select("a", "b", "links")
    )


def _find_core_edges(nodes: DataFrame) -> DataFrame:
    """Return the edges within each core, with the same schema as :func:`_find_verified_edges`."""
    members = nodes.filter("core >= 0").select("label", "core", "node", "copies")
    cores = members.groupBy("label", "core").agg(
        F.min("node").alias("b"), F.sum("copies").alias("size")
    )
    joined = salted_join(members, cores, ["label", "core"], ["node"], "inner")
    return joined.selectExpr("node AS a", "b", "size - copies AS links")


def _select_vector_columns(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    label = col(label_col) if label_col else lit(0)
    return vectors.select(
        col(id_col).alias("vec_id"),
        label.alias("label"),
        col(vector_col).alias("vector"),
    )


def _is_valid_vector() -> Column:
    is_finite_nonzero = forall("vector", is_finite) & exists(
        "vector", lambda value: value != 0
    )
    return coalesce(col("label").isNotNull() & is_finite_nonzero, lit(False))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    threshold: float = COSINE_THRESHOLD,
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per input row.

    Vectors match at a cosine similarity of at least ``threshold``; with ``label_col``, their labels must also be equal.
    ``n_links`` is the number of other rows matched directly. ``component_id`` is the smallest id in the connected
    component, and rows with that id are marked ``kept``.

    A row matches nothing if its label is null, or its vector is null, empty, zero, or contains a null or non-finite
    value. Vectors of different lengths never match. Duplicate rows match each other. Null ids sort last.
    Other columns are ignored, and empty input gives an empty result.
    """
    rows = _select_vector_columns(vectors, id_col, vector_col, label_col)
    is_valid = _is_valid_vector()
    content_hashes = xxhash64("label", "vector").alias("digest"), F.hash(
        "vector", "label"
    ).alias("check")
    keyed = rows.filter(is_valid).select("*", *content_hashes)

    first_values = [first(name).alias(name) for name in ("label", "vector")]
    dup_stats = F.count("*").alias("copies"), F.min("vec_id").alias("least")
    distinct = (
        keyed.groupBy(CONTENT_KEY)
        .agg(*first_values, *dup_stats)
        .withColumn("dimensions", F.size("vector"))
    )
    distinct = materialize(distinct.withColumn("node", monotonically_increasing_id()))
    signature = _pivot_signature(
        _choose_pivots(distinct, threshold, index), threshold, index
    )
    with_signatures = distinct.withColumn("description", signature)
    nodes = materialize(
        with_signatures.select("node", "label", "dimensions", "copies", "description.*")
    )

    verified_edges = _find_verified_edges(
        nodes, distinct.select("node", "vector"), threshold, index
    )
    edges = materialize(verified_edges.union(_find_core_edges(nodes)))
    degrees = edges.groupBy(col("a").alias("node")).agg(F.sum("links").alias("links"))
    clustered = distinct.join(degrees, "node", "left").join(
        graph.connected_components(edges), "node", "left"
    )
    cluster_exprs = (
        "coalesce(root, node) AS root",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    clustered = materialize(clustered.selectExpr(*CONTENT_KEY, "least", *cluster_exprs))
    components = clustered.groupBy("root").agg(F.min("least").alias("component_id"))
    by_content = salted_join(clustered, components, ["root"], ["digest"], "inner")

    valid_rows = salted_join(
        keyed.select("vec_id", *CONTENT_KEY),
        by_content,
        CONTENT_KEY,
        ["vec_id"],
        "inner",
    )
    invalid_rows = rows.filter(~is_valid).select(
        "vec_id", lit(0).cast("long"), "vec_id"
    )
    result = valid_rows.select("vec_id", "n_links", "component_id").union(invalid_rows)
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def estimate_link_recall(
    vectors: DataFrame,
    results: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    threshold: float = COSINE_THRESHOLD,
    max_probes: int = 1000,
) -> float:
    """Estimate edge recall of ``results`` from :func:`find_near_duplicate_vectors` on up to ``max_probes`` vectors.

    The probes are compared with all rows by brute force. Ids must be unique. Recall is 1 if there are no true edges.
    """
    valid_rows = _select_vector_columns(vectors, id_col, vector_col, label_col).filter(
        _is_valid_vector()
    )
    rows = valid_rows.select(
        "vec_id", xxhash64("label", F.size("vector")).alias("kind"), "vector"
    )
    sample = (
        bounded_sample(rows, max_probes, "vec_id")
        .join(results.select("vec_id", "n_links"), "vec_id")
        .toArrow()
    )
    if not len(sample):
        return 1.0
    dim = pc.max(pc.list_value_length(sample["vector"])).as_py()
    probe_vectors = normalise_vectors(sample["vector"].combine_chunks(), dim)
    probe_keys = sample["kind"].to_numpy()
    step = max(1, MAX_SCORES_PER_BATCH // max(probe_vectors.shape))

    def count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
        ):
            is_similar = (
                normalise_vectors(chunk["vector"], dim) @ probe_vectors.T >= threshold
            )
            yield pa.record_batch(
                {
                    "links": [
                        np.sum(
                            is_similar
                            & (chunk["kind"].to_numpy()[:, None] == probe_keys)
                        )
                    ]
                }
            )

    n_true_edges = rows.mapInArrow(count_edges, "links BIGINT").agg(
        F.sum("links")
    ).first()[0] - len(sample)
    return pc.sum(sample["n_links"]).as_py() / n_true_edges if n_true_edges > 0 else 1.0
