"""Near-duplicate document detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one segment
differs by at most one bit. Each segment is therefore indexed under its variants with one bit replaced by a
wildcard, and an equi-join on the variants finds every segment that is one bit away.

Exact duplicates are never compared pairwise. The search runs on distinct fingerprints, and the join on distinct
segment values, with at most two values per variant. Fingerprints that share a value are verified in blocks.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    shiftleft,
    struct,
    xxhash64,
)

from rotorwatch.llm import graph
from rotorwatch.llm.rows import (
    DOCUMENT_KEY,
    wrap_rows,
    document_key,
    salted_join,
    unwrap_rows,
)
from rotorwatch.sources.folders import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Target number of fingerprints per verification block. Fingerprints in a block share a segment value.
BLOCK_SIZE = 256


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a BIGINT: the bits set in more than half of its word shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. A text that is null or has no words returns 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def _segment_values(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per segment, with the segment's bit ``mask`` and masked ``value``."""
    segments = np.array_split(np.arange(BITS), max_distance // 2 + 1)
    masks = [
        lit(int(np.bitwise_or.reduce(1 << bits))).cast("long") for bits in segments
    ]
    exploded = fingerprints.select("fingerprint", explode(array(*masks)).alias("mask"))
    return exploded.withColumn("value", expr("fingerprint & mask"))


def _find_one_bit_pairs(segment_values: DataFrame) -> DataFrame:
    """Find segment value pairs (``low``, ``high``) that differ by one bit by joining on their wildcard variants."""
    wildcards = explode(
        array(*(shiftleft(lit(1).cast("long"), bit) for bit in range(BITS)))
    )
    indexed = segment_values.select(
        "mask", "value", wildcards.alias("wildcard")
    ).filter("wildcard & mask != 0")
    variant_cols = ["mask", "wildcard", expr("value & ~wildcard").alias("low")]
    bit_unset, bit_set = (
        indexed.filter(f"value & wildcard {op} 0").select(variant_cols)
        for op in ("=", "!=")
    )
    matches = bit_unset.join(bit_set.hint("shuffle_hash"), ["mask", "wildcard", "low"])
    return matches.select("mask", "low", expr("low | wildcard").alias("high"))


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build the edges (``a``, ``b``) of a similarity graph over distinct fingerprints.

    The graph has the same connected components as one linking every pair within ``max_distance`` bits.
    """
    segments = _segment_values(fingerprints, max_distance)
    block_counts = materialize(
        segments.groupBy("mask", "value").agg(
            ceil(count("*") / block_size).alias("blocks")
        )
    )
    with_block_counts = salted_join(
        segments,
        block_counts.filter("blocks > 1"),
        ["mask", "value"],
        ["fingerprint"],
        "left",
    )
    block_id = pmod(xxhash64("fingerprint"), coalesce("blocks", lit(1))).alias("block")
    blocks = materialize(
        with_block_counts.groupBy("mask", "value", block_id).agg(
            collect_list("fingerprint").alias("members")
        )
    )

    value_pairs = _find_one_bit_pairs(block_counts).union(
        block_counts.select("mask", "value", "value")
    )
    block_pairs = (
        value_pairs.join(
            blocks.toDF("mask", "low", "low_block", "lefts"), ["mask", "low"]
        )
        .join(blocks.toDF("mask", "high", "high_block", "rights"), ["mask", "high"])
        .filter(
            "low != high OR low_block < high_block OR (low_block = high_block AND size(lefts) > 1)"
        )
        .repartition("mask", "low", "high", "low_block", "high_block")
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            edges = []
            for left_block, right_block in zip(batch["lefts"], batch["rights"]):
                left = left_block.values.to_numpy()
                right = right_block.values.to_numpy()
                left_idx, right_idx = np.nonzero(
                    np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                    <= max_distance
                )
                edges.append(graph.to_star_edges(left[left_idx], right[right_idx]))
            yield pa.record_batch(
                list(graph.to_star_edges(*map(np.concatenate, zip(*edges)))),
                names=["a", "b"],
            )

    # Most block pairs are chance collisions between single fingerprints. Filter them out in the JVM.
    is_candidate = f"size(lefts) + size(rights) > 2 OR bit_count(lefts[0] ^ rights[0]) <= {max_distance}"
    return (
        block_pairs.filter(is_candidate)
        .select("lefts", "rights")
        .mapInArrow(verify_candidates, graph.EDGE_SCHEMA)
    )


def _assign_duplicate_groups(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's key, ``doc_id`` and ``fingerprint``, with its group's canonical document in ``first``."""
    fingerprinted = materialize(
        docs.select(
            *document_key(id_col, text_col),
            col(id_col).alias("doc_id"),
            fingerprint(col(text_col), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", *DOCUMENT_KEY)
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = graph.connected_components(
        materialize(link_similar_fingerprints(distinct_fingerprints, max_distance))
    ).toDF("fingerprint", "root")
    with_component = distinct_fingerprints.join(
        components, "fingerprint", "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    canonical_docs = with_component.groupBy("root").agg(F.min("first").alias("first"))
    groups = salted_join(
        with_component.drop("first"), canonical_docs, ["root"], ["fingerprint"], "inner"
    )
    return salted_join(fingerprinted, groups, ["fingerprint"], ["owner"], "inner")


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts are never truncated. Texts that are null or have no words get fingerprint 0 and are matched like any
    other. Identical rows count as duplicates. Null ids sort last, so ``component_id`` is null only if every id
    in the group is null. Other columns are ignored, and empty input returns an empty result.
    """
    grouped = _assign_duplicate_groups(
        docs, id_col, text_col, shingle_words, max_distance
    )
    return grouped.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id per :func:`find_near_duplicate_groups` group, preserving all columns."""
    grouped = _assign_duplicate_groups(
        docs, id_col, text_col, shingle_words, max_distance
    )
    canonical_keys = (
        grouped.filter("owner = first.owner AND version = first.version")
        .select(DOCUMENT_KEY)
        .distinct()
    )
    deduplicated = wrap_rows(docs, *document_key(id_col, text_col)).dropDuplicates(
        DOCUMENT_KEY
    )
    return unwrap_rows(
        deduplicated.join(canonical_keys.hint("shuffle_hash"), DOCUMENT_KEY)
    )
